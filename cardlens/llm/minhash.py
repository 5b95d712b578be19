"""Near copies by MinHash with sequential Bayesian verification.

A document is the set of its word shingles. Each of HASHES hash functions keeps
the smallest value of a set; two sets agree in such a value with the probability
of their Jaccard similarity. Documents that agree in all values of one of the
bands are candidates. Their signatures are compared batch by batch, and a pair is
given up once the probability that it is similar enough, given the agreements so
far, falls below MISS. What is left is verified on the full sets.

No group is expanded into its pairs. Documents with equal sets are one. Each
candidate of a band is first compared with the band's first document; only bands
that this leaves in several groups are compared throughout, in blocks if they are
large. Documents that may be linked, directly or through others, form a region,
to which their full sets move once. There, documents already linked are not
compared again.

A link is missed only if no band catches it or its signature misleads: at the
limit of 0.8 that is about 1 in 50,000, and less for closer texts. No link is
reported that the full sets don't confirm.

Null and empty texts have no shingles and no links. Rows that are equal in id and
text are one document; different texts that share an id, or have none, each
count, and a null id comes last.
"""

from __future__ import annotations

from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from cardlens.functions.lineage import as_table
from cardlens.llm.components import components
from cardlens.llm.jaccard_join import _links_in_blocks, shingle_sets
from cardlens.llm.repeats import _groups
from cardlens.llm.tables import broadcast_if_small, with_keys
from cardlens.llm.tokens import mix

BANDS, ROWS = 24, 4
HASHES = BANDS * ROWS
BATCH = 32
MISS = 1e-6
# Signatures take 384 bytes, so a task holds some 20 MB of them.
BLOCK_DOCS = 25_000
# Full sets take 8 bytes a shingle.
REGION_DOCS, REGION_SHINGLES = 5000, 4_000_000

FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of HASHES smallest values for each set of shingles that is not empty."""
    begin = at[:-1][np.diff(at) > 0]
    found = np.empty((len(begin), HASHES), np.uint32)
    if len(begin):
        for i, factor in enumerate(FACTORS):
            found[:, i] = np.minimum.reduceat(((values * factor) >> np.uint64(32)).astype(np.uint32), begin)
    return found


@lru_cache
def agreements_needed(percent: int) -> list[tuple[int, int]]:
    """After how many values how many must agree, so that the similarity may still reach ``percent``.

    With every similarity equally likely at first, the probability that it is at least t after m agreements among n
    is that of at most m successes among n + 1 trials of probability t.
    """
    t, needed = percent / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        total, m = 0.0, -1
        while total < MISS:
            m += 1
            total += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        needed.append((n, m))
    return needed


def may_be_similar(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which rows of the signatures ``a`` and ``b`` (or one signature) survive every batch."""
    left, agree, done = np.arange(len(a)), np.zeros(len(a), np.int64), 0
    for n, needed in agreements_needed(percent):
        other = b[left, done:n] if b.ndim == 2 else b[done:n]
        agree = agree + (a[left, done:n] == other).sum(axis=1)
        left, agree, done = left[agree >= needed], agree[agree >= needed], n
    return left


def _rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, HASHES)


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """``id``, ``name``, set size ``n``, two digests of the set, and its signature (null for empty sets)."""
    schema = StructType([docs.schema["id"], docs.schema["name"], *[StructField(c, LongType()) for c in ("n", "digest", "check")], StructField("signature", BinaryType())])

    def run(batches):
        for batch in batches:
            for first, value, at in shingle_sets(batch.column("text"), width):
                n = np.diff(at)
                digests = [np.diff(np.append(np.uint64(0), np.cumsum(v))[at]).view(np.int64) for v in (mix(value), mix(value ^ FACTORS[0]))]
                made = iter(signatures(value, at))
                packed = pa.array([next(made).tobytes() if k else None for k in n.tolist()], pa.binary())
                names = [batch.column(c).slice(first, len(n)) for c in ("id", "name")]
                yield pa.RecordBatch.from_arrays([*names, pa.array(n), *map(pa.array, digests), packed], names=schema.names)

    return docs.mapInArrow(run, schema)


def _signed(rows: DataFrame, sketches: DataFrame) -> DataFrame:
    """``rows`` with the signature of each ``id``; signatures of other documents don't move."""
    wanted = broadcast_if_small(as_table(rows.select("id").distinct(), "candidates"))
    return rows.join(sketches.select("id", "signature").join(wanted, "id", "left_semi"), "id")


def _surviving(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (``a``, ``b``) whose signatures may belong to similar sets. Few different ``a`` stand for many pairs."""
    first = as_table(_signed(pairs.select(F.col("a").alias("id")).distinct(), sketches).select(F.col("id").alias("a"), F.col("signature").alias("of_a")), "first-signatures")
    both = _signed(pairs.withColumnRenamed("b", "id"), sketches).withColumnsRenamed({"id": "b", "signature": "of_b"}).join(broadcast_if_small(first, 100_000), "a")

    def run(batches):
        for batch in batches:
            kept = pa.array(may_be_similar(_rows(batch.column("of_a")), _rows(batch.column("of_b")), percent))
            yield batch.select(["a", "b"]).take(kept)

    return both.select("a", "b", "of_a", "of_b").mapInArrow(run, pairs.select("a", "b").schema)


def in_blocks(rows: DataFrame, limit: int) -> DataFrame:
    """``task``, ``id`` and ``group`` for ``rows`` (``key``, ``id``, ``group``).

    Any two rows of one key and of different groups meet in some task. Groups above ``limit`` are dealt out in blocks
    of their own, which are not paired with each other; the others share blocks.
    """
    sizes = rows.groupBy("key", "group").agg(F.count("*").alias("n"))
    part = F.when(F.col("n") > limit, F.col("group"))
    parts = as_table(sizes.withColumn("part", F.xxhash64(part.isNull(), part)).groupBy("key", "part").agg(F.sum("n").alias("n"), F.max(part.isNull()).alias("mixed")), "parts-of-bands")
    last = (F.ceil(F.col("n") / limit) - 1).cast("long")
    blocks = parts.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last))).select("key", "mixed", F.struct("part", "block").alias("a"))
    pairs = blocks.join(blocks.select("key", F.col("a").alias("b")), "key").where("a <= b and (mixed or a.part != b.part)")
    places = as_table(pairs.select("key", F.xxhash64("key", "a", "b").alias("task"), F.explode(F.array_distinct(F.array("a", "b"))).alias("block")).select("key", "task", "block.part", "block.block"), "pairs-of-blocks")
    dealt = rows.join(sizes.select("key", "group", F.xxhash64(part.isNull(), part).alias("part")), ["key", "group"])
    dealt = dealt.join(broadcast_if_small(parts.select("key", "part", last.alias("last"))), ["key", "part"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("last") + 1))
    return dealt.join(broadcast_if_small(places), ["key", "part", "block"]).select("task", "id", "group")


def _compared_throughout(bands: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) that put documents of different groups together if any of their signatures survive.

    ``bands`` holds ``key``, ``id`` and ``group``.
    """
    crowded = broadcast_if_small(as_table(bands.groupBy("key").count().where(F.col("count") > BLOCK_DOCS).select("key"), "crowded-bands"))
    tasks = bands.join(crowded, "key", "left_anti").select(F.col("key").alias("task"), "id", "group")
    if crowded.take(1):
        tasks = tasks.unionByName(in_blocks(bands.join(crowded, "key", "left_semi"), BLOCK_DOCS))
    rows = _signed(as_table(tasks, "tasks"), sketches).select(F.col("task").alias("key"), "group", "signature")
    schema = StructType([StructField(c, bands.schema["group"].dataType) for c in ("a", "b")])

    def run(batches):
        for table in _groups(batches):
            table = table.combine_chunks()
            key, group, signature = table.column("key").to_numpy(), table.column("group").to_numpy().copy(), _rows(table.column("signature"))
            cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
            a, b = [], []
            for first, end in zip(cuts[:-1], cuts[1:], strict=True):
                now = group[first:end]
                for i in range(first, end):
                    other = np.flatnonzero(now[i - first :] != group[i]) + i
                    for found in np.unique(group[other[may_be_similar(signature[other], signature[i], percent)]]):
                        a.append(group[i])
                        b.append(found)
                        now[now == found] = group[i]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=schema.names)

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, schema)


def _regions(sketches: DataFrame, percent: int) -> DataFrame:
    """``key`` and ``id`` of documents that may be linked with others; all that may be linked share a key."""
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", 1 + 4 * ROWS * i, 4 * ROWS)) for i in range(BANDS)])
    rows = sketches.where("signature is not null").select("id", F.explode(keys).alias("key"))
    shared = rows.groupBy("key").agg(F.count("*").alias("size"), F.min("id").alias("first"), F.bit_xor(F.xxhash64("id")).alias("members")).where("size > 1")
    # Bands with the same members are one.
    shared = as_table(shared.groupBy("size", "first", "members").agg(F.min("key").alias("key")).select("key", "first"), "shared-bands")
    bands = as_table(rows.join(broadcast_if_small(shared), "key"), "documents-in-bands")
    candidates = as_table(bands.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct(), "candidate-pairs")
    likely = as_table(_surviving(candidates, sketches, percent), "likely-pairs")
    groups = as_table(components(likely), "likely-groups").select("id", F.col("component").alias("group"))
    grouped = as_table(bands.select("key", "id").join(broadcast_if_small(groups), "id", "left").withColumn("group", F.coalesce("group", "id")), "bands-with-groups")
    split = as_table(grouped.groupBy("key").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a != b").select("key"), "bands-in-several-groups")
    more = _compared_throughout(grouped.join(broadcast_if_small(split), "key", "left_semi"), sketches, percent)
    others = components(likely.unionByName(more)).select(F.col("component").alias("key"), "id")
    return others.unionByName(others.select("key", F.col("key").alias("id")).distinct())


def verified(ids: np.ndarray, values: np.ndarray, at: np.ndarray, percent: int) -> np.ndarray:
    """For each document of a region, the smallest id it is linked with, directly or through others."""
    n, signature = np.diff(at), signatures(values, at)
    names, code = np.unique(values, return_inverse=True)
    mark, group, place = np.zeros(len(names), bool), ids.copy(), np.arange(len(ids))
    for i in range(len(ids)):
        # Earlier documents were compared with this one in their turn.
        other = np.flatnonzero((place > i) & (group != group[i]) & (100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i])))
        other = other[may_be_similar(signature[other], signature[i], percent)]
        if not len(other):
            continue
        begin = np.concatenate([[0], np.cumsum(n[other])])
        theirs = np.arange(begin[-1]) + np.repeat(at[other] - begin[:-1], n[other])
        own = code[at[i] : at[i + 1]]
        mark[own] = True
        both = np.add.reduceat(mark[code[theirs]], begin[:-1], dtype=np.int64)
        mark[own] = False
        linked = np.unique(group[other[100 * both >= percent * (n[other] + n[i] - both)]])
        if len(linked):
            group[np.isin(group, linked) | (group == group[i])] = min(linked[0], group[i])
    return group


def _with_shingles(docs: DataFrame, regions: DataFrame, width: int) -> DataFrame:
    """``regions`` (``key``, ``id``) with each document's full set."""
    schema = StructType([StructField("key", LongType()), docs.schema["id"], StructField("shingles", BinaryType())])

    def run(batches):
        for batch in batches:
            for first, value, at in shingle_sets(batch.column("text"), width):
                packed = pa.array([value[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([*[batch.column(c).slice(first, len(packed)) for c in ("key", "id")], packed], names=schema.names)

    return docs.join(broadcast_if_small(regions), "id").select("key", "id", "text").mapInArrow(run, schema)


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join the linked documents of each region."""
    schema = StructType([StructField(c, members.schema["id"].dataType) for c in ("a", "b")])

    def run(batches):
        for table in _groups(batches):
            table = table.combine_chunks()
            key, ids, sets = table.column("key").to_numpy(), table.column("id").to_numpy(), table.column("shingles").to_pylist()
            cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                at = np.concatenate([[0], np.cumsum([len(s) // 8 for s in sets[i:j]])])
                group = verified(ids[i:j], np.frombuffer(b"".join(sets[i:j]), np.uint64), at, percent)
                yield pa.RecordBatch.from_arrays([pa.array(c[group != ids[i:j]]) for c in (ids[i:j], group)], names=schema.names)

    return members.repartition("key").sortWithinPartitions("key").mapInArrow(run, schema)


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` (the smallest id reachable over links) and ``kept``.

    Two documents are linked when their sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or
    more. ``kept`` holds for the first document of each group. Ids are whole numbers.
    """
    keyed = with_keys(docs.select(F.col(id_col).alias("name"), F.coalesce(text, F.lit("")).alias("text")), "name", "text", nulls_last=True)
    keyed = keyed.select(F.col("_key").alias("id"), "name", "text")
    sketches = as_table(_sketches(keyed, width), "sketches")
    same = as_table(sketches.where("n > 0").groupBy("digest", "check", "n").agg(F.min("id").alias("first"), F.count("*").alias("size")).where("size > 1").drop("size"), "equal-sets")
    copies = as_table(sketches.join(broadcast_if_small(same), ["digest", "check", "n"]).where("id != first").select("id", "first"), "copies")
    single = as_table(sketches.join(broadcast_if_small(copies.select("id")), "id", "left_anti").select("id", "n", "signature"), "different-sets")

    regions = as_table(_regions(single, percent), "regions")
    sizes = regions.join(single.select("id", "n"), "id").groupBy("key").agg(F.count("*").alias("docs"), F.sum("n").alias("shingles"))
    large = broadcast_if_small(as_table(sizes.where((F.col("docs") > REGION_DOCS) | (F.col("shingles") > REGION_SHINGLES)).select("key"), "large-regions"))
    links = as_table(_links(_with_shingles(keyed, regions.join(large, "key", "left_anti"), width), percent), "links-in-regions")
    if large.take(1):
        members = as_table(_with_shingles(keyed, regions.join(large, "key", "left_semi"), width), "members-of-large-regions")
        links = links.unionByName(as_table(_links_in_blocks(members, percent), "links-in-blocks"))

    groups = broadcast_if_small(as_table(components(links), "linked-documents"))
    of_copies = copies.join(groups.withColumnRenamed("id", "first"), "first", "left").select("id", F.coalesce("component", "first").alias("component"))
    later = as_table(groups.unionByName(of_copies), "later-documents").withColumnRenamed("component", "component_id")
    if sketches.where("id is distinct from name").take(1):
        names = sketches.select(F.col("id").alias("component_id"), F.col("name").alias("component_name"))
        later = later.join(names, "component_id").select("id", F.col("component_name").alias("component_id"))
    later = broadcast_if_small(as_table(later.withColumn("kept", F.lit(False)), "later-documents"))
    return sketches.join(later, "id", "left").select(
        F.col("name").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("kept").isNull(), F.col("name")).otherwise(F.col("component_id")).alias("component_id"), F.col("kept").isNull().alias("kept")
    )
