"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams on the executors and sends one count vector per
language to the driver; the log-probability matrix (languages x BUCKETS) is
broadcast. Scoring sums rows of that matrix over all n-grams of a whole text.

A text that is null or has no letters gets ``und`` with score 0. Languages are
whatever non-null labels the training rows carry.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, DoubleType, StringType, StructField, StructType

BUCKETS = 1 << 15
SIZES = (1, 2, 3)
CHUNK_CHARS = 1 << 20
CHUNK_CELLS = 1 << 22
MAX_LANGUAGES = 1000


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngrams(texts: list[str | None]):
    """Hashed n-grams of each text, in pieces: first text, starts of the texts, code points, and a bucket array for each size.

    Zeros after every text keep n-grams from reaching into the next one.
    """
    first = 0
    while first < len(texts):
        end, chars = first, 0
        while end < len(texts) and (end == first or chars < CHUNK_CHARS):
            chars += len(texts[end] or "")
            end += 1
        lowered = [(t or "").lower() for t in texts[first:end]]
        codes = np.frombuffer("\0\0\0".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.cumsum([0, *[len(t) + 3 for t in lowered]])
        is_letter = letters()[codes]
        codes = np.where(is_letter, codes, 0).astype(np.uint32)
        h, found = np.zeros(len(codes), np.uint32), []
        for n in range(max(SIZES)):
            h[: len(codes) - n] = (h[: len(codes) - n] ^ codes[n:]) * np.uint32(0x9E3779B1)
            if n + 1 in SIZES:
                found.append(((h ^ (h >> 15)) % BUCKETS).astype(np.int32))
        yield first, starts, is_letter, found
        first = end


def _sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` rows of each language, chosen by a hash of the text."""
    counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages: the model would not fit a broadcast")
    if not counts:
        return labelled
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, per_language / r["count"]))])
    return labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)


def train(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 5000, smoothing: float = 0.1) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probability matrix (BUCKETS x languages), from about ``per_language`` texts of each."""
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for first, starts, _, found in ngrams(batch.column("text").to_pylist()):
                here, which = np.unique(langs[first : first + len(starts) - 1], return_inverse=True)
                # The zeros after a text go with it: they are the same few n-grams for every language.
                offset = np.repeat(which * BUCKETS, np.diff(starts))
                for buckets in found:
                    counts = np.bincount(offset + buckets[: len(offset)], minlength=len(here) * BUCKETS).reshape(-1, BUCKETS)
                    for lang, add_up in zip(here.tolist(), counts, strict=True):
                        totals[lang] = totals.get(lang, 0) + add_up
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], names=["lang", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int64) for x in table.column("counts"))
        return pa.table({"lang": [table.column("lang")[0].as_py()], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = StructType([StructField("lang", StringType()), StructField("counts", BinaryType())])
    rows = sorted(_sample(labelled, per_language).mapInArrow(count, schema).groupBy("lang").applyInArrow(add, schema).collect())
    if not rows:
        return [], np.zeros((BUCKETS, 0), np.float32)
    counts = np.stack([np.frombuffer(r["counts"], np.int64) for r in rows], axis=1) + smoothing
    return [r["lang"] for r in rows], np.log(counts / counts.sum(axis=0)).astype(np.float32)


def log_likelihoods(starts: np.ndarray, found: list[np.ndarray], matrix: np.ndarray) -> np.ndarray:
    """Sum of the matrix rows of each text's n-grams (texts x languages).

    At most CHUNK_CELLS cells are looked up at a time, so memory follows
    neither the length of a text nor the number of languages.
    """
    sums = np.zeros((len(starts) - 1, matrix.shape[1]))
    step = max(1, CHUNK_CELLS // matrix.shape[1])
    for begin in range(0, starts[-1], step):
        end = min(begin + step, starts[-1])
        first, last = np.searchsorted(starts, begin, "right") - 1, np.searchsorted(starts, end)
        cuts = np.maximum(starts[first:last], begin) - begin
        for buckets in found:
            sums[first:last] += np.add.reduceat(matrix[buckets[begin:end]], cuts, axis=0, dtype=np.float64)
    return sums


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the posterior probability of that language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]
    schema = StructType([*kept, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def run(batches):
        langs, matrix = shared.value
        for batch in batches:
            names, scores = [], []
            for _, starts, is_letter, found in ngrams(batch.column(text).to_pylist()):
                known = np.add.reduceat(is_letter, starts[:-1], dtype=np.int64) > 0
                if not langs:
                    names += ["und"] * len(known)
                    scores += [0.0] * len(known)
                    continue
                sums = log_likelihoods(starts, found, matrix)
                best = sums.argmax(axis=1)
                p = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
                names += [langs[i] if k else "und" for i, k in zip(best, known, strict=True)]
                scores += np.where(known, p, 0.0).tolist()
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=schema.names)

    return docs.mapInArrow(run, schema)
