"""Removing byte strings that occur earlier, by the order of suffixes up to a fixed length.

The longest previous factor of a place is the longest string starting there
that also starts earlier. Here only one question matters: is that factor at
least ``length`` bytes long? So the lengths themselves are not computed.
Suffixes that share an anchor are ordered by their first ``length`` bytes, and
then by place; a suffix then has a long enough factor exactly if the one before
it is equal.

Later copies go and the first stays. Matches never cross documents; null and
empty texts have no bytes and nothing to remove.
Rows that are equal in id and text are one document. Different texts that share
an id, or have none, are different documents; those without an id come first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from cardlens.llm.repeats import byte_tokens, covered, suffix_ranks, with_repeats
from cardlens.llm.tables import for_each_document
from cardlens.llm.tokens import BYTE_VALUES

BYTES_IN_ORDER = np.sort(BYTE_VALUES)


def has_previous_factor(values: np.ndarray, start: np.ndarray, ids: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Whether the longest previous factor of each window start reaches ``length``."""
    rank = suffix_ranks(np.searchsorted(BYTES_IN_ORDER, values), start, length)
    order = np.lexsort((at, ids, rank))
    neighbour = order[:-1]
    long_enough = (rank[order[1:]] == rank[neighbour]) & ((ids[order[1:]] != ids[neighbour]) | (at[order[1:]] != at[neighbour]))
    found = np.zeros(len(start), bool)
    found[order[1:]] = long_enough
    return found


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay."""
    return for_each_document(docs, id_col, text, lambda own: _without_repeats(own, length))


def _without_repeats(docs: DataFrame, length: int) -> DataFrame:
    marked = with_repeats(docs, byte_tokens, length, length * 3 // 8, has_previous_factor, same_document=True)
    schema = StructType([StructField("id", docs.schema["id"].dataType), *[StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")], StructField("kept", BinaryType())])

    def run(batches):
        for batch in batches:
            rows = []
            for t, copy, ranges in zip(batch.column("text"), batch.column("copy").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
                data = np.frombuffer(t.as_buffer(), np.uint8)
                gone = covered(len(data), copy, ranges, length)
                rows.append((len(data), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum()), data[~gone].tobytes()))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column("id"), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.binary())], names=schema.names)

    return marked.mapInArrow(run, schema)
