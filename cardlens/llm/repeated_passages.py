"""Removing passages of words that repeat across documents, by comparing windows in groups.

Each window of ``length`` words is grouped by an anchor, a short run of words
inside it, so groups can be compared apart, each in memory; where too many
share an anchor, they are grouped by whole windows. Within a group, windows are
numbered by content. A number that occurs several times is a repeated passage,
and all its windows but those of the first document are later copies.

Words are runs without ASCII white space, compared unchanged. A passage that
repeats only within one document stays. Null and empty texts have no words.
Rows that are equal in id and text are one document. Different texts that share
an id, or have none, are different documents; those without an id come first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cardlens.llm.repeats import covered, suffix_ranks, with_repeats, word_tokens
from cardlens.llm.tables import for_each_document


def in_earlier_document(values: np.ndarray, start: np.ndarray, ids: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Which windows also occur in a document of a smaller id."""
    number = suffix_ranks(np.unique(values, return_inverse=True)[1], start, length)
    order = np.lexsort((ids, number))
    first = np.ones(len(order), bool)
    first[1:] = number[order[1:]] != number[order[:-1]]
    return ids > ids[order[first]][number]


def remove_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed`` and ``kept``, the words that stay, joined by spaces."""
    return for_each_document(docs, id_col, text, lambda own: _without_passages(own, length))


def _without_passages(docs: DataFrame, length: int) -> DataFrame:
    marked = with_repeats(docs, word_tokens, length, length * 3 // 5, in_earlier_document, same_document=False)
    schema = StructType([StructField("id", docs.schema["id"].dataType), StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept", StringType())])

    def run(batches):
        for batch in batches:
            sizes, removed, kept = [], [], []
            for t, copy, ranges in zip(batch.column("text"), batch.column("copy").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
                said = t.as_buffer().to_pybytes().split()
                gone = covered(len(said), copy, ranges, length)
                sizes.append(len(said))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, g in zip(said, gone.tolist(), strict=True) if not g) if removed[-1] else b" ".join(said))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], names=schema.names)

    return marked.mapInArrow(run, schema)
