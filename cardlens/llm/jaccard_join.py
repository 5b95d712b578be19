"""Exact Jaccard join of documents' word n-grams in metric space.

The distance of two sets, one minus their Jaccard similarity, obeys the
triangle inequality. Regions are formed around pivots, and a document near a
boundary is placed in every region that a partner of it can belong to, so
regions are joined one by one and no link is lost.

The first pivots are single shingles. A set's nearest pivot is its rarest
shingle; a partner within the distance e shares all but a few shingles, so a
set of n is placed with its n - ceil((1-e)n) + 1 rarest ones. Rarity is counted
over all documents, which leaves texts without near copies alone in their
regions. A region that is still large is divided again: documents become
pivots, and a set goes to the nearest one and to all that are at most 2e
farther. Within a region, distances to a few pivots rule out most pairs, and
documents already linked through others are not compared again.

A large region that pivots cannot divide is mostly one group of near copies.
Its documents are linked with the pivots directly and dealt out in blocks. Only
blocks that such links have not put together yet are compared with each other,
so a group of any size is spread over many tasks of a bounded size.

Links are reported as connected components. Null and empty texts have no
shingles and no links. Rows that are equal in id and text are one document;
different texts that share an id, or have none, are different documents, and a
null id is the largest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from cardlens.functions.lineage import as_table
from cardlens.llm.components import components
from cardlens.llm.repeats import _groups, without_copies
from cardlens.llm.tables import broadcast_if_small, for_each_document, with_keys
from cardlens.llm.tokens import BYTE_VALUES, LOWER, Sums, chunks, mix, rows_of, words

REGION_DOCS = 5000
MEETINGS = 3
PIVOTS = 8
FAR = 0.8
MAX_LEVELS = 6


def shingle_sets(column: pa.Array, width: int):
    """Distinct shingle hashes of each text: first text, hashes sorted within each text, and where each text's begin."""
    for first, _, data, offsets in chunks(column):
        start, end, firsts = words(data, offsets)
        said = Sums(BYTE_VALUES[LOWER[data]]).of(start, end)
        left = np.repeat(firsts[1:], np.diff(firsts)) - np.arange(len(said))
        size = np.repeat(np.diff(firsts), np.diff(firsts))
        value = said.copy()
        for i in range(1, width):
            more = np.flatnonzero(left > i)
            value[more] = mix(value[more] * np.uint64(0x9E3779B97F4A7C15) + said[more + i])
        # A text with fewer words is one shingle.
        whole = (left >= width) | (size < width) & (left == size)
        row, value = rows_of(firsts)[whole], value[whole]
        order = np.lexsort((value, row))
        row, value = row[order], value[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
        row, value = row[new], value[new]
        yield first, value, np.searchsorted(row, np.arange(len(offsets)))


def _lists(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """One list for each text, of the values from ``begin`` up to ``end``."""
    size = end - begin
    offsets = np.concatenate([[0], np.cumsum(size)])
    at = np.repeat(begin - offsets[:-1], size) + np.arange(offsets[-1])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values[at].view(np.int64)))


def _signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Size of each set and the shingles that may be among its rarest.

    Shingles whose hash is in the low part of its range come first in the order
    of rarity, which keeps the count small; a set with too few of them adds its
    next ones by hash (``late``). ``room`` is how many more than the low ones are needed.
    """
    limit = np.uint64(min(2.5 * (1 - percent / 100), 1.0) * (2**64 - 2**12))
    schema = StructType([docs.schema["id"], StructField("n", LongType()), StructField("room", IntegerType()), StructField("early", ArrayType(LongType())), StructField("late", ArrayType(LongType()))])

    def run(batches):
        for batch in batches:
            for first, value, at in shingle_sets(batch.column("text"), width):
                n = np.diff(at)
                low = np.add.reduceat(np.append(value < limit, False), np.minimum(at[:-1], len(value)), dtype=np.int64) * (n > 0)
                needed = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
                room = needed - low
                late = at[:-1] + low + np.maximum(room, 0)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, len(n)), pa.array(n, pa.int64()), pa.array(room.astype(np.int32)), _lists(value, at[:-1], at[:-1] + low), _lists(value, at[:-1] + low, late)], names=schema.names)

    return docs.mapInArrow(run, schema)


def _placements(sets: DataFrame, percent: int) -> DataFrame:
    """``key``, ``id`` and ``size``: regions that together hold every pair of documents sharing one of their rarest shingles.

    Near copies share many of them. Documents that meet in several regions are put into one region together, so that
    their shingles move once; other regions stay only where their members are not together already.
    """
    early = sets.select("id", "n", "room", F.explode("early").alias("key"))
    several = as_table(early.groupBy("key").count().where("count > 1"), "shared-shingles")
    shared = early.join(several, "key")
    of_doc = Window.partitionBy("id")
    ranked = shared.withColumns({"rank": F.row_number().over(of_doc.orderBy("count", "key")), "shared": F.count("*").over(of_doc)})
    # Shingles that no other document has are the rarest and take their places first.
    rows = as_table(ranked.where(F.col("rank") <= F.col("room") + F.col("shared")).select("key", "id", "n").unionByName(sets.select(F.explode("late").alias("key"), "id", "n")), "rarest-shingles")
    regions = rows.groupBy("key").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("members"), F.min("id").alias("first"), F.min("n").alias("least"), F.max("n").alias("most"))
    # Two sets of too different sizes cannot be similar.
    regions = regions.where((F.col("size") > 2) | (F.col("size") == 2) & (100 * F.col("least") >= percent * F.col("most")))
    regions = as_table(regions.groupBy("size", "members", "first").agg(F.min("key").alias("key"), F.count("*").alias("times")).drop("members"), "regions")
    places = as_table(rows.select("key", "id").join(broadcast_if_small(regions), "key"), "regions-of-rarest-shingles")

    meetings = places.groupBy("id", "first").agg(F.sum("times").alias("times")).where(F.col("times") >= MEETINGS)
    together = as_table(components(meetings.select(F.col("id").alias("a"), F.col("first").alias("b"))), "documents-that-meet")
    joined = as_table(places.join(broadcast_if_small(together), "id", "left").withColumn("component", F.coalesce("component", "id")), "joined-regions")
    split = as_table(joined.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b").select("key"), "regions-not-joined")
    groups = joined.select("id", "component").distinct()
    sizes = as_table(groups.groupBy("component").agg(F.count("*").alias("size")).where("size > 1"), "joined-sizes")
    groups = groups.join(broadcast_if_small(sizes), "component").select(F.xxhash64("component").alias("key"), "id", "size")
    return groups.unionByName(joined.join(broadcast_if_small(split), "key", "left_semi").select("key", "id", "size"))


def _with_sets(docs: DataFrame, places: DataFrame, width: int) -> DataFrame:
    """``places`` (``key``, ``id``) with each document's shingles."""
    keys = as_table(places.groupBy(F.col("id").alias("_id")).agg(F.collect_list("key").alias("keys")), "regions-of-documents")
    held = docs.join(broadcast_if_small(keys.select("_id")), F.col("id") == F.col("_id"), "left_semi").join(keys, F.col("id") == F.col("_id"))
    schema = StructType([StructField("key", LongType()), docs.schema["id"], StructField("shingles", BinaryType())])

    def run(batches):
        for batch in batches:
            for first, value, at in shingle_sets(batch.column("text"), width):
                packed = pa.array([value[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())
                keys = batch.column("keys").slice(first, len(packed))
                row = np.repeat(np.arange(len(packed)), keys.value_lengths().to_numpy(zero_copy_only=False))
                flat = keys.flatten()
                for i in range(0, len(row), 1000):
                    part = pa.array(row[i : i + 1000])
                    yield pa.RecordBatch.from_arrays([flat[i : i + 1000], batch.column("id").slice(first).take(part), packed.take(part)], names=schema.names)

    return held.select("id", "text", "keys").mapInArrow(run, schema)


def cells(distance: np.ndarray, reach: float) -> np.ndarray:
    """Cells (columns) that each document belongs to, given its distances to the pivots; the last cell holds what is far from all.

    Two documents within ``reach`` of each other always meet: their distances to any pivot differ by ``reach`` at most.
    """
    reach += 1e-9
    nearest = distance.min(axis=1, keepdims=True)
    near = (distance <= nearest + 2 * reach) & (distance <= FAR + reach)
    return np.concatenate([near, nearest > FAR - reach], axis=1)


def _divide(members: DataFrame, reach: float, level: int) -> DataFrame:
    """Members of large regions, placed in smaller ones around pivots taken from them."""
    chosen = [F.min_by("shingles", F.xxhash64("id", F.lit(level * PIVOTS + i))).alias(f"p{i}") for i in range(PIVOTS)]
    pivots = broadcast_if_small(as_table(members.groupBy("key").agg(*chosen), "pivots"), 1000)
    schema = StructType([*[members.schema[c] for c in ("key", "id", "shingles")], StructField("parent", LongType())])

    def run(batches):
        for batch in batches:
            sets = [np.frombuffer(s, np.uint64) for s in batch.column("shingles").to_pylist()]
            around = [[np.frombuffer(s, np.uint64) for s in batch.column(f"p{i}").to_pylist()] for i in range(PIVOTS)]
            distance = np.empty((len(sets), PIVOTS))
            for i, column in enumerate(around):
                for j, (a, b) in enumerate(zip(sets, column, strict=True)):
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    distance[j, i] = 1 - both / (len(a) + len(b) - both)
            row, cell = np.nonzero(cells(distance, reach))
            key = mix(batch.column("key").to_numpy().view(np.uint64)[row] + cell.astype(np.uint64) + np.uint64(1000 * level))
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column("id").take(pa.array(row)), batch.column("shingles").take(pa.array(row)), batch.column("size").take(pa.array(row))], names=schema.names)

    return members.join(pivots, "key").mapInArrow(run, schema)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def join_region(ids: np.ndarray, values: np.ndarray, at: np.ndarray, percent: int, known: np.ndarray | None = None) -> np.ndarray:
    """For each document of a region, the smallest id it is linked with, directly or through others.

    ``known`` holds such ids as far as they are known before; documents that share one are not compared.
    """
    n, reach = np.diff(at), 1 - percent / 100 + 1e-9
    if len(ids) == 2:
        return np.full(2, ids.min()) if similar(values[: at[1]], values[at[1] :], percent) else ids
    names, rank = np.unique(values, return_inverse=True)
    mark, group, pivots = np.zeros(len(names), bool), (ids if known is None else known).copy(), []
    place = np.arange(len(ids))
    for i in range(len(ids)):
        # Earlier documents were compared with this one in their turn.
        other = (place > i) & (group != group[i]) & (100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i]))
        for distance in pivots:
            other &= np.abs(distance - distance[i]) <= reach
        if not other.any():
            continue
        own = rank[at[i] : at[i + 1]]
        mark[own] = True
        both = np.add.reduceat(mark[rank], at[:-1], dtype=np.int64)
        mark[own] = False
        union = n + n[i] - both
        if len(pivots) < PIVOTS:
            pivots.append(1 - both / union)
        linked = np.unique(group[other & (100 * both >= percent * union)])
        if len(linked):
            group[np.isin(group, linked) | (group == group[i])] = min(linked[0], group[i])
    return group


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Links between documents of each region (``key``, ``id``, ``shingles``), which may bring a ``group`` that is known before."""
    grouped = "group" in members.columns
    schema = StructType([StructField("a", members.schema["id"].dataType), StructField("b", members.schema["id"].dataType)])

    def run(batches):
        for table in _groups(batches):
            table = table.combine_chunks()
            key, ids, sets = table.column("key").to_numpy(), table.column("id").to_numpy(), table.column("shingles").to_pylist()
            cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
            a, b = [], []
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                if j - i > 1:
                    at = np.concatenate([[0], np.cumsum([len(s) // 8 for s in sets[i:j]])])
                    known = table.column("group").to_numpy()[i:j] if grouped else None
                    group = join_region(ids[i:j], np.frombuffer(b"".join(sets[i:j]), np.uint64), at, percent, known)
                    linked = group != ids[i:j]
                    a.append(ids[i:j][linked])
                    b.append(group[linked])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    # Documents without a known group come first: once they are compared, little is left to do for the others.
    order = ["key", F.col("group") != F.col("id")] if grouped else ["key"]
    return members.repartition("key").sortWithinPartitions(*order).mapInArrow(run, schema)


def _with_leaders(members: DataFrame, percent: int) -> DataFrame:
    """``members`` with a ``leader``: the smallest id among the pivots that a document is linked with, null if there are none."""
    chosen = [F.min_by(F.struct("id", "shingles"), F.xxhash64("id", F.lit(-1 - i))).alias(f"p{i}") for i in range(PIVOTS)]
    pivots = broadcast_if_small(as_table(members.groupBy("key").agg(*chosen), "leaders"), 1000)
    schema = StructType([*[members.schema[c] for c in ("key", "id", "shingles")], StructField("leader", members.schema["id"].dataType)])

    def run(batches):
        for batch in batches:
            around, leaders = {}, []
            for row, (key, packed) in enumerate(zip(batch.column("key").to_pylist(), batch.column("shingles").to_pylist(), strict=True)):
                if key not in around:
                    found = {p["id"]: np.frombuffer(p["shingles"], np.uint64) for p in (batch.column(f"p{i}")[row].as_py() for i in range(PIVOTS))}
                    at = np.concatenate([[0], np.cumsum([len(s) for s in found.values()])])
                    around[key] = list(zip(join_region(np.array(list(found)), np.concatenate(list(found.values())), at, percent).tolist(), found.values(), strict=True))
                own = np.frombuffer(packed, np.uint64)
                leaders.append(next((leader for leader, s in around[key] if similar(own, s, percent)), None))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in schema.names[:3]], pa.array(leaders, batch.column("id").type)], names=schema.names)

    return members.join(pivots, "key").mapInArrow(run, schema)


def _links_in_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Links of large regions, each joined as many pairs of blocks of at most about REGION_DOCS documents together."""
    together = F.col("leader").isNotNull()
    led = as_table(_with_leaders(members, percent).withColumn("part", F.xxhash64(together, "leader")), "documents-with-leaders")
    last = F.ceil(F.count("*") / max(1, REGION_DOCS // 2)) - 1
    parts = as_table(led.groupBy("key", "part").agg(last.cast("long").alias("last"), F.max(together).alias("together")), "parts-of-regions")
    blocks = parts.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), "last"))).select("key", "together", F.struct("part", "block").alias("a"))
    pairs = blocks.join(blocks.select("key", F.col("a").alias("b")), "key").where("a <= b and not (together and a.part = b.part)")
    pairs = pairs.select("key", F.xxhash64("key", "a", "b").alias("task"), F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    places = as_table(pairs.select("key", "block.part", "block.block", "task"), "pairs-of-blocks")
    dealt = led.join(broadcast_if_small(parts.select("key", "part", "last")), ["key", "part"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("last") + 1))
    rows = dealt.join(broadcast_if_small(places), ["key", "part", "block"]).select(F.col("task").alias("key"), "id", "shingles", F.coalesce("leader", "id").alias("group"))
    return _links(rows, percent).unionByName(led.where("leader != id").select(F.col("id").alias("a"), F.col("leader").alias("b")))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles``, and ``component_id``, the smallest id reachable over links.

    Two documents are linked when their sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.
    """
    return for_each_document(docs, id_col, text, lambda own: _groups_of(own, width, percent), ("component_id",), nulls_last=True)


def _groups_of(docs: DataFrame, width: int, percent: int) -> DataFrame:
    single, copies = without_copies(docs)
    sets = as_table(_signatures(single, width, percent), "shingle-sets")
    places = as_table(_placements(sets, percent), "placements")
    is_large, reach = F.col("size") > REGION_DOCS, 1 - percent / 100
    links = as_table(_links(_with_sets(single, places.where(~is_large), width), percent), "links-in-regions")
    large = places.where(is_large)
    if large.take(1):
        sizes = as_table(large.select("key", "size").distinct(), "region-sizes")
        members = as_table(_with_sets(single, large, width).join(broadcast_if_small(sizes), "key"), "large-regions")
        for level in range(1, MAX_LEVELS + 1):
            parts = as_table(_divide(members, reach, level), "divided-regions")
            sizes = parts.groupBy("key").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("members"), F.min("id").alias("first"), F.min("parent").alias("parent"))
            # Cells with the same members are one region.
            sizes = as_table(sizes.groupBy("size", "members", "first").agg(F.min("key").alias("key"), F.min("parent").alias("parent")).select("key", "size", "parent"), "region-sizes")
            parts = parts.drop("parent").join(broadcast_if_small(sizes), "key")
            # A region that pivots hardly divide is joined in blocks: more copies of it would only add work.
            last = (F.col("size") * 2 > F.col("parent")) | F.lit(level == MAX_LEVELS)
            links = links.unionByName(as_table(_links(parts.where(~is_large).select("key", "id", "shingles"), percent), "links-in-regions"))
            whole = parts.where(is_large & last).select("key", "id", "shingles")
            if whole.take(1):
                links = links.unionByName(as_table(_links_in_blocks(whole, percent), "links-in-blocks"))
            members = as_table(parts.where(is_large & ~last).select("key", "id", "shingles", "size"), "large-regions")
            if not members.take(1):
                break
    groups = as_table(components(links).select(F.col("id").alias("_id"), "component"), "components")
    known = sets.select("id", "n").join(broadcast_if_small(groups), F.col("id") == F.col("_id"), "left").select("id", "n", F.coalesce("component", "id").alias("component"))
    later = known.join(copies, F.col("id") == F.col("first")).select(F.col("_copy").alias("id"), "n", F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("_copy")).alias("component"))
    return known.unionByName(later).select("id", F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of linked ones."""
    keyed = with_keys(docs, id_col, text, nulls_last=True)
    groups = _groups_of(keyed.select(F.col("_key").alias("id"), F.coalesce(text, F.lit("")).alias("text")), width, percent)
    dropped = as_table(groups.where("component_id != id").select(F.col("id").alias("_dropped")), "similar-documents")
    return keyed.join(broadcast_if_small(dropped), F.col("_key") == F.col("_dropped"), "left_anti").select(*docs.columns)
