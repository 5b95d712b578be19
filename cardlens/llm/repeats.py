"""Finding windows of a fixed length that occur earlier in a corpus.

Comparing all windows would move many times the corpus. Instead each window
names an anchor: the run of ``gram`` tokens in it with the smallest hash. Equal
windows have equal anchors at equal offsets, and neighbouring windows mostly
share one, so a document is described by a few anchors for every hundred
tokens. Only windows whose anchor occurs more than once can be repeated; their
text moves as blocks, grouped by anchor, to where it is compared exactly.

Copies are folded before they are grouped: of equal texts the first document
stands for all, and of equal blocks the first one. What is left of an anchor
that very many different blocks share is split by a longer key, the windows
themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from cardlens.functions.lineage import as_table
from cardlens.llm.tables import broadcast_if_small
from cardlens.llm.tokens import BYTE_VALUES, Sums, chunks, mix, words

# Splits texts into tokens: their values, where each text's tokens begin, and the first and end byte of each token.
Tokens = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
# Marks the windows of a group of blocks that occur earlier: token values, and for each window its first token, document and place.
Earlier = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]

GROUP_BLOCKS = 20_000
BATCH_BYTES = 2 << 20


def byte_tokens(data: np.ndarray, offsets: np.ndarray):
    at = np.arange(len(data))
    return BYTE_VALUES[data], offsets, at, at + 1


def word_tokens(data: np.ndarray, offsets: np.ndarray):
    start, end, firsts = words(data, offsets)
    return Sums(BYTE_VALUES[data]).of(start, end), firsts, start, end


def anchors(values: np.ndarray, offsets: np.ndarray, length: int, gram: int):
    """Runs of windows that share an anchor: hash of the anchor, text, first window (in tokens of the text), number of windows."""
    n = len(values) - gram + 1
    ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.flatnonzero(ends - np.arange(len(values)) >= length)
    if not len(starts):
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    at = np.arange(n)
    grams = Sums(values).of(at, at + gram)
    # The place in the low bits makes the first of equal hashes the smallest.
    bits = np.uint64(max(1, int(n).bit_length()))
    least = (grams >> bits << bits) | at.astype(np.uint64)
    width, span = length - gram + 1, 1
    while 2 * span <= width:
        least[:-span] = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least[: span - width] = np.minimum(least[: span - width], least[width - span :])
    place = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    text = np.searchsorted(offsets, starts[first], "right") - 1
    return grams[place[first]], text, starts[first] - offsets[text], np.diff(np.append(first, len(starts)))


def suffix_ranks(rank: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """Rank of the suffixes at ``start`` by their first ``length`` tokens, given the rank of every single token.

    Ranks of a greater depth come from as many neighbouring ranks as fit 64 bits, so equal ranks mean equal tokens.
    """
    depth = 1
    while depth < length:
        bits = max(1, int(rank.max()).bit_length())
        deeper = min(length, depth * (64 // bits))
        places = [*range(0, deeper - depth, depth), deeper - depth]
        at = start if deeper == length else np.arange(len(rank))
        key = np.zeros(len(at), np.uint64)
        for place in places:
            key = (key << np.uint64(bits)) | rank[np.minimum(at + place, len(rank) - 1)].astype(np.uint64)
        rank = np.unique(key, return_inverse=True)[1]
        depth = deeper
    return rank


def _scan(docs: DataFrame, tokens: Tokens, length: int, gram: int) -> DataFrame:
    schema = StructType([StructField("key", LongType()), docs.schema["id"], StructField("at", IntegerType()), StructField("n", IntegerType())])

    def run(batches):
        for batch in batches:
            ids = batch.column("id")
            for first, _, data, offsets in chunks(batch.column("text")):
                values, firsts, _, _ = tokens(data, offsets)
                key, text, at, n = anchors(values, firsts, length, gram)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), ids.take(pa.array(text + first)), pa.array(at.astype(np.int32)), pa.array(n.astype(np.int32))], names=schema.names)

    return docs.mapInArrow(run, schema)


def _blocks(docs: DataFrame, shared: DataFrame, tokens: Tokens, length: int) -> DataFrame:
    """Text of each run of windows in ``shared``."""
    runs = shared.groupBy("id").agg(F.collect_list(F.struct("key", "at", "n")).alias("runs"))
    ids = as_table(shared.select(F.col("id").alias("_id")).distinct(), "documents-with-shared-anchors")
    held = docs.join(broadcast_if_small(ids), F.col("id") == F.col("_id"), "left_semi").join(runs, "id")
    schema = StructType([StructField("key", LongType()), docs.schema["id"], StructField("at", IntegerType()), StructField("n", IntegerType()), StructField("content", BinaryType())])

    def run(batches):
        for batch in batches:
            lists = batch.column("runs")
            for first, end, data, offsets in chunks(batch.column("text")):
                _, firsts, start_byte, end_byte = tokens(data, offsets)
                here = lists.slice(first, end - first)
                flat, sizes = here.flatten(), here.value_lengths().to_numpy(zero_copy_only=False)
                text = np.repeat(np.arange(end - first), sizes)
                at, n = flat.field("at").to_numpy(), flat.field("n").to_numpy()
                from_byte = start_byte[firsts[text] + at]
                to_byte = end_byte[firsts[text] + at + n + length - 2]
                raw = data.tobytes()
                for i in range(0, len(at), 20_000):
                    part = slice(i, i + 20_000)
                    content = pa.array([raw[a:b] for a, b in zip(from_byte[part].tolist(), to_byte[part].tolist(), strict=True)], pa.binary())
                    yield pa.RecordBatch.from_arrays([flat.field("key")[part], batch.column("id").take(pa.array(text[part] + first)), flat.field("at")[part], flat.field("n")[part], content], names=schema.names)

    return held.select("id", "text", "runs").mapInArrow(run, schema)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by key in tables of about BATCH_BYTES that end where a key ends."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        at = 0
        while at < len(batch):
            step = batch.slice(at, 2000)
            at += len(step)
            if size >= BATCH_BYTES and held:
                last, keys = held[-1].column("key")[-1].as_py(), step.column("key").to_numpy()
                cut = int(np.argmax(keys != last)) if (keys != last).any() else len(keys)
                held.append(step.slice(0, cut))
                if cut == len(keys):
                    continue
                yield pa.Table.from_batches(held)
                held, size, step = [], 0, step.slice(cut)
            held.append(step)
            size += step.nbytes
    if held:
        yield pa.Table.from_batches(held)


def _compare(firsts: DataFrame, tokens: Tokens, length: int, earlier: Earlier) -> DataFrame:
    """Which windows of each block occur earlier in another block of its group: ``hits``, as pairs of first window and count."""
    schema = StructType([*[firsts.schema[c] for c in ("key", "digest", "n", "id", "at")], StructField("hits", BinaryType())])

    def run(batches):
        for table in _groups(batches):
            table = table.combine_chunks()
            n = table.column("n").to_numpy()
            parts = []
            content = table.column("content").combine_chunks()
            for _, _, data, offsets in chunks(content, 1 << 62):
                values, begins, _, _ = tokens(data, offsets)
                block = np.repeat(np.arange(len(n)), n)
                inner = np.arange(len(block)) - np.repeat(np.cumsum(n) - n, n)
                ids, at = table.column("id").to_numpy()[block], table.column("at").to_numpy()[block] + inner
                hit = earlier(values, begins[:-1][block] + inner, ids, at, length)
                # Runs of hits within a block.
                edge = np.ones(len(hit), bool)
                edge[1:] = (hit[1:] != hit[:-1]) | (inner[1:] == 0)
                begin = np.flatnonzero(edge)
                count = np.diff(np.append(begin, len(hit)))
                begin, count = begin[hit[begin]], count[hit[begin]]
                pairs = np.stack([inner[begin], count], axis=1).astype(np.int32)
                cuts = np.searchsorted(block[begin], np.arange(len(n) + 1))
                parts += [pairs[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield from table.select(["key", "digest", "n", "id", "at"]).append_column("hits", pa.array(parts, pa.binary())).to_batches()

    return firsts.select("key", "digest", "n", "id", "at", "content").repartition("key").sortWithinPartitions("key").mapInArrow(run, schema)


def _split_windows(blocks: DataFrame, tokens: Tokens, length: int) -> DataFrame:
    """Blocks cut into single windows, keyed by the window itself."""
    schema = blocks.select("key", "id", "at", "n", "content").schema

    def run(batches):
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column("content")):
                values, firsts, start_byte, end_byte = tokens(data, offsets)
                n = batch.column("n").to_numpy()[first:end]
                block = np.repeat(np.arange(len(n)), n)
                inner = np.arange(len(block)) - np.repeat(np.cumsum(n) - n, n)
                begin = firsts[block] + inner
                key = mix(Sums(values).of(begin, begin + length) ^ np.uint64(length))
                raw = data.tobytes()
                content = pa.array([raw[a:b] for a, b in zip(start_byte[begin].tolist(), end_byte[begin + length - 1].tolist(), strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column("id").take(pa.array(block + first)), pa.array((batch.column("at").to_numpy()[first + block] + inner).astype(np.int32)), pa.array(np.ones(len(key), np.int32)), content], names=schema.names)

    return blocks.select("key", "id", "at", "n", "content").mapInArrow(run, schema)


def repeated_windows(docs: DataFrame, tokens: Tokens, length: int, gram: int, earlier: Earlier, same_document: bool) -> DataFrame:
    """Windows of ``docs`` (``id``, ``text``) that occur earlier: ``id``, first window ``at``, ``n`` windows.

    Earlier means in a document with a smaller id or, if ``same_document``, also further to the front of the same one.
    """
    found = _scan(docs, tokens, length, gram)
    several = as_table(found.groupBy("key").count().where("count > 1").select("key"), "shared-anchors")
    shared = as_table(found.join(broadcast_if_small(several, 3_000_000), "key", "left_semi"), "shared-runs")
    blocks = as_table(_blocks(docs, shared, tokens, length).withColumn("digest", F.xxhash64("content", "n")), "blocks")

    def fold(rows: DataFrame) -> DataFrame:
        first = rows.groupBy("key", "digest", "n").agg(F.min(F.struct("id", "at")).alias("first"), F.any_value("content").alias("content"))
        return as_table(first.select("key", "digest", "n", "first.id", "first.at", "content"), "first-blocks")

    firsts = fold(blocks)
    crowded = as_table(firsts.groupBy("key").count().where(F.col("count") > GROUP_BLOCKS).select("key"), "crowded-anchors")
    if crowded.take(1):
        few = broadcast_if_small(crowded)
        windows = _split_windows(blocks.join(few, "key", "left_semi"), tokens, length).withColumn("digest", F.xxhash64("content", "n"))
        blocks = as_table(blocks.join(few, "key", "left_anti").unionByName(windows), "split-blocks")
        firsts = fold(blocks)
    compared = as_table(_compare(firsts, tokens, length, earlier), "compared-blocks")

    first = compared.select("key", "digest", "n", F.col("id").alias("first_id"), F.col("at").alias("first_at"), "hits")
    later = F.col("id") > F.col("first_id")
    if same_document:
        later = later | (F.col("at") > F.col("first_at"))
    rows = blocks.select("key", "digest", "n", "id", "at").join(first, ["key", "digest", "n"]).where(later | (F.length("hits") > 0))
    rows = rows.select("id", "at", "n", F.when(~later, F.col("hits")).alias("hits"))
    schema = StructType([docs.schema["id"], StructField("at", IntegerType()), StructField("n", IntegerType())])

    def ranges(batches):
        for batch in batches:
            at, n, hits = batch.column("at").to_numpy(), batch.column("n").to_numpy(), batch.column("hits").to_pylist()
            pairs = [np.frombuffer(h, np.int32).reshape(-1, 2) if h is not None else np.array([[0, k]], np.int32) for h, k in zip(hits, n, strict=True)]
            if pairs:
                row, flat = np.repeat(np.arange(len(at)), [len(p) for p in pairs]), np.concatenate(pairs)
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row)), pa.array((at[row] + flat[:, 0]).astype(np.int32)), pa.array(flat[:, 1].astype(np.int32))], names=schema.names)

    return rows.mapInArrow(ranges, schema)


def _merged(windows: DataFrame) -> DataFrame:
    """One row per document with its ranges of windows, adjoining ones joined."""
    lists = windows.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("at", "n"))).alias("ranges"))

    def run(batches):
        for batch in batches:
            ranges = batch.column("ranges")
            flat, size = ranges.flatten(), ranges.value_lengths().to_numpy(zero_copy_only=False)
            row, at, n = np.repeat(np.arange(len(batch)), size), flat.field("at").to_numpy(), flat.field("n").to_numpy()
            # Blocks of a document never overlap, so only touching ones join.
            new = np.ones(len(at), bool)
            new[1:] = (at[1:] != at[:-1] + n[:-1]) | (row[1:] != row[:-1])
            first = np.flatnonzero(new)
            total = np.add.reduceat(n, first) if len(first) else n
            offsets = np.searchsorted(row[first], np.arange(len(batch) + 1)).astype(np.int32)
            pairs = pa.StructArray.from_arrays([pa.array(at[first].astype(np.int32)), pa.array(total.astype(np.int32))], names=["at", "n"])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(pa.array(offsets), pairs)], names=["id", "ranges"])

    return lists.mapInArrow(run, lists.schema)


def without_copies(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` (``id``, ``text``) without later copies of equal texts, and those copies (``_copy``) with the ``first`` id of each text."""
    digests = as_table(docs.select("id", F.sha2("text", 256).alias("digest")), "text-digests")
    same = as_table(digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"), "equal-texts")
    copies = broadcast_if_small(as_table(digests.join(broadcast_if_small(same), "digest").where("id > first").select(F.col("id").alias("_copy"), "first"), "copies"))
    return docs.join(copies, F.col("id") == F.col("_copy"), "left_anti"), copies


def with_repeats(docs: DataFrame, tokens: Tokens, length: int, gram: int, earlier: Earlier, same_document: bool) -> DataFrame:
    """``docs`` (``id``, ``text``) plus ``copy`` (an earlier document has the same text) and ``ranges``, the repeated windows of the others."""
    single, copies = without_copies(docs)
    windows = as_table(repeated_windows(single, tokens, length, gram, earlier, same_document), "repeated-windows")
    ranges = as_table(_merged(windows), "repeated-ranges")
    size = ranges.agg(F.sum(F.size("ranges"))).first()[0] or 0
    ranges = ranges.select(F.col("id").alias("_id"), "ranges")
    if size <= 2_000_000:
        ranges = F.broadcast(ranges)
    return docs.join(copies, F.col("id") == F.col("_copy"), "left").join(ranges, F.col("id") == F.col("_id"), "left").select("id", "text", F.col("_copy").isNotNull().alias("copy"), "ranges")


def covered(n: int, copy: bool, ranges, length: int) -> np.ndarray:
    """Which of a text's ``n`` tokens lie in a repeated window."""
    if copy:
        return np.full(n, n >= length)
    steps = np.zeros(n + 1, np.int64)
    for r in ranges or ():
        steps[r["at"]] += 1
        steps[r["at"] + r["n"] + length - 1] -= 1
    return np.cumsum(steps[:-1]) > 0
