"""Drawing documents whose words resemble a target corpus.

A document is described by its words and pairs of neighbouring words, hashed
into a fixed number of buckets. Counts over both corpora give every bucket a
gain, the logarithm of how much more often the target uses it. The mean gain of
a document is its weight. Adding Gumbel noise to the weights turns taking the
highest scores into drawing without replacement in proportion to them; the
noise comes from a hash of the id, so a draw can be repeated.

The lowest score that is still drawn is found by a distributed quickselect:
rows are counted below, at and above a few random pivots, and only the part
that holds the wanted position is looked at again. Only what is drawn is sorted.

Words are runs of letters a-z, digits and non-ASCII characters, after
lower-casing A-Z. Null and empty texts have no words, a weight of 0, and are
never drawn. Every row is a document of its own, also when ids repeat; a null id
comes before others in a tie.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cardlens.functions.lineage import as_table
from cardlens.functions.order_stats import global_positions
from cardlens.llm.tokens import LOWER, chunks, rows_of, words

BUCKETS = 10_000
PIVOTS = 15
SHORT_WORD = 32
GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

# CRC-32 of single bytes, without the inversions at both ends.
_BYTE = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)


def _after_zeros(level: int) -> np.ndarray:
    """What 2**level zero bytes make of each byte (4 x 256) of a CRC-32."""
    table = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for _ in range(1 << min(level, 6)):
        table = _BYTE[table & 255] ^ (table >> 8)
    for _ in range(6, level):
        table = _apply(table, table)
    return table


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


_ZEROS: list[np.ndarray] = []


def joined_crc(left: np.ndarray, right: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings written one after the other, from the CRC-32 of each and the length of the second."""
    left = left.copy()
    for level in range(int(right_bytes.max(initial=0)).bit_length()):
        if level == len(_ZEROS):
            _ZEROS.append(_after_zeros(level))
        longer = np.flatnonzero((right_bytes >> level) & 1)
        left[longer] = _apply(_ZEROS[level], left[longer])
    return left ^ right


def word_crcs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of each word."""
    crc = np.full(len(start), 0xFFFFFFFF, np.uint32)
    size = end - start
    left = np.flatnonzero(size <= SHORT_WORD)
    for place in range(SHORT_WORD):
        left = left[size[left] > place]
        crc[left] = _BYTE[(crc[left] ^ data[start[left] + place]) & 255] ^ (crc[left] >> 8)
    crc ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(size > SHORT_WORD):
        crc[i] = zlib.crc32(data[start[i] : end[i]])
    return crc


def features(column: pa.Array):
    """Buckets of the words and word pairs of each text: first text, number of words of each text, text and bucket of each feature."""
    for first, _, data, offsets in chunks(column):
        data = LOWER[data]
        start, end, firsts = words(data, offsets, GAPS)
        crc, row = word_crcs(data, start, end), rows_of(firsts)
        pair = np.flatnonzero(row[1:] == row[:-1])
        spaced = joined_crc(crc[pair], np.full(len(pair), zlib.crc32(b" "), np.uint32), np.ones(len(pair), np.int64))
        pairs = joined_crc(spaced, crc[pair + 1], (end - start)[pair + 1])
        yield first, np.diff(firsts), np.concatenate([row, row[pair]]), np.concatenate([crc, pairs]) % BUCKETS


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, _, bucket in features(batch.column("text")):
                total += np.bincount(bucket, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for r in docs.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its share in the source, each count raised by one."""
    of_source, of_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * of_source / ((s + 1.0) * of_target))) for s, t in zip(source.tolist(), target.tolist(), strict=True)])


def weights(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """``docs`` (``id``, ``text``) as ``id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain of a text's features."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)
    schema = StructType([docs.schema["id"], *[StructField(c, LongType()) for c in ("n_words", "n_features", "weight")]])

    def score(batches):
        for batch in batches:
            for first, n, row, bucket in features(batch.column("text")):
                size = np.bincount(row, minlength=len(n))
                # Sums of doubles are exact here: gains are small whole numbers.
                total = np.bincount(row, shared.value[bucket], len(n)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, len(n)), *map(pa.array, (n, size, total // np.maximum(size, 1)))], names=schema.names)

    return docs.mapInArrow(score, schema)


def _noise(id_col: str, seed: int):
    """Thousandths of standard Gumbel noise from a hash of the seed and the id."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def kth_key(rows: DataFrame, k: int):
    """The ``k``-th smallest value (from 1) of the column ``key``, whose values all differ."""
    step = 0
    while True:
        step += 1
        picked = rows.select("key").orderBy(F.xxhash64("key", F.lit(step))).limit(PIVOTS).collect()
        pivots = sorted((r["key"] for r in picked), key=lambda p: [(v is not None, v) for v in p])
        # An even part lies between two pivots, an odd one is a pivot itself.
        part = sum((F.col("key") > p).cast("int") + (F.col("key") >= p).cast("int") for p in map(_literal, pivots))
        for found, n in sorted(rows.groupBy(part.alias("part")).count().collect()):
            if k <= n:
                break
            k -= n
        if found % 2:
            return pivots[found // 2]
        rows = as_table(rows.select("key").where(part == found), "keys-between-pivots")


def _literal(key):
    return F.struct(*[F.lit(v).cast("long").alias(name) for name, v in key.asDict().items()])


def draw(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, id_col: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """One row per document: id, ``n_features``, ``weight``, ``score`` and ``rank``, null where a document is not drawn.

    Drawn are ``percent`` of the documents with at least ``min_words`` words, those of the highest scores; ties go
    to the smaller id, which must be a whole number.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    gain = gains(bucket_counts(docs), bucket_counts(target, target_text))
    scored = weights(docs, gain).withColumn("score", F.col("weight") + _noise("id", seed))
    # Stored, so that a row keeps its place when a task runs again.
    key = F.struct((-F.col("score")).alias("low"), F.col("id").cast("long").alias("id"), F.monotonically_increasing_id().alias("place"))
    scored = as_table(scored.withColumn("key", key), "scored-documents")
    able = F.col("n_words") >= min_words
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    k = scored.where(able).count() * percent // 100
    if not k:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = able & (F.col("key") <= _literal(kth_key(scored.where(able), k)))
    ranked = global_positions(scored.where(drawn), [F.col("key")], "rank")
    return ranked.select(*columns, "rank").unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
