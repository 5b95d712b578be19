"""Finding benchmark passages in documents by a prefix-filtered set join.

A window is ``width`` consecutive words of a benchmark item (a shorter item is
one window). A document contains a window only if it has all of its words, so
it is enough to look for one of them. The words of each window are ordered by
rarity over all documents, and only documents with its rarest word are
candidates. In those, the place of that word and its offset in the window give
the only possible start; the start must lie inside the document, and the words
there must equal the window exactly.

Only DataFrame functions are used. Words are runs of letters, digits and
non-ASCII characters, compared after lower-casing A-Z. Null and empty texts
have no words. Items without an id count for hits but not as items. Rows that
are equal in id and text are one document; different texts that share an id, or
have none, each get a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cardlens.functions.lineage import as_table
from cardlens.llm.tables import broadcast_if_small, for_each_document, with_keys

GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Rows of a lookup table with one window each: about 50 MB. Larger ones are
# looked up block by block, each block against all documents.
BLOCK_ROWS = 200_000


def _words(text: Column) -> Column:
    """Words of ``text``, with an empty entry at the end, and one at the start if the text starts with a gap."""
    return F.split(F.concat(F.coalesce(text, F.lit("")), F.lit(" ")), GAPS)


def _folded(text: Column) -> Column:
    """A cheap key for look-ups: equal texts have equal keys, and words fold alone as they do within a text."""
    return F.lower(F.replace(text, F.lit("Σ"), F.lit("σ")))


def windows_of(items: DataFrame, width: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct (``item_id``, ``words``) windows of all items, A-Z lower-cased."""
    words = F.array_remove(_words(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())), "")
    starts = F.sequence(F.lit(0), F.greatest(F.size("all") - width, F.lit(0)))
    return items.select(F.col(item_id).cast("string").alias("item_id"), words.alias("all")).where(F.size("all") > 0).select("item_id", "all", F.explode(starts).alias("start")).select("item_id", F.slice("all", F.col("start") + 1, width).alias("words")).distinct()


def _blocks(table: DataFrame, key: str) -> list[DataFrame]:
    """A stored table as pieces that are small enough to broadcast, split by ``key``."""
    n = -(-table.count() // BLOCK_ROWS) or 1
    return [F.broadcast(table.where(F.pmod(F.xxhash64(F.lit(n), key), F.lit(n)) == i) if n > 1 else table) for i in range(n)]


def _key(word: Column) -> Column:
    return F.xxhash64(_folded(word))


def _rarest_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``key`` and ``offset`` of the rarest word of each distinct window whose words all occur in ``docs``."""
    parts = windows.select("words").distinct().select("words", F.posexplode(F.transform("words", _key)).alias("offset", "key"))
    wanted = as_table(parts.select("key").distinct(), "benchmark-words")
    # The outer form keeps the optimizer from adding a filter that would split every text twice.
    said = docs.select(F.explode_outer(_words(_folded(F.coalesce("text", F.lit(""))))).alias("word")).select(F.xxhash64("word").alias("key"))
    counts = None
    for block in _blocks(wanted, "key"):
        part = said.join(block, "key").groupBy("key").count()
        counts = part if counts is None else counts.unionByName(part)
    whole = parts.join(counts, "key").groupBy("words").agg(F.count("*").alias("n"), F.min_by(F.struct("key", "offset"), F.struct("count", "key", "offset")).alias("r"))
    return whole.where(F.col("n") == F.size("words")).select("words", "r.key", "r.offset")


def benchmark_hits(docs: DataFrame, items: DataFrame, width: int = 10, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``n_hit`` (words inside any occurring window) and ``items`` (ids, sorted as strings)."""
    return for_each_document(docs, id_col, text, lambda own: _hits(own, items, width))


def _hits(docs: DataFrame, items: DataFrame, width: int) -> DataFrame:
    windows = as_table(windows_of(items, width), "benchmark-windows")
    rarest = as_table(_rarest_words(docs, windows), "rarest-words")

    # The empty entry that ends every text meets this row, which brings one row with the word count for each document.
    end_mark = docs.sparkSession.range(1).select(F.lit(None).cast("array<string>").alias("words"), _key(F.lit("")).alias("key"), F.lit(0).alias("offset"))
    placed = docs.select("id", _words(F.col("text")).alias("w")).select("id", "w", F.posexplode_outer("w").alias("at", "said")).withColumn("key", _key(F.col("said")))
    start = F.col("at") - F.col("offset")
    # Positions count a leading empty entry; only their distances matter.
    fits = (start >= 0) & (start + F.size("words") < F.size("w"))
    same = F.translate(F.array_join(F.slice("w", F.greatest(start + 1, F.lit(1)), F.size("words")), " "), UPPER, UPPER.lower()) == F.array_join("words", " ")
    is_end = F.col("words").isNull() & (F.col("at") == F.size("w") - 1)
    found = None
    for i, block in enumerate(_blocks(rarest, "key")):
        part = placed.join(F.broadcast(block.unionByName(end_mark)) if i == 0 else block, "key").where(is_end | (F.col("words").isNotNull() & fits & same))
        part = part.select("id", F.when(is_end, F.col("at") - (F.element_at("w", 1) == "").cast("int") + (F.size("w") == 1).cast("int")).alias("n_words"), start.alias("start"), (start + F.size("words")).alias("end"), "words")
        found = part if found is None else found.unionByName(part)
    found = as_table(found, "occurring-windows")
    occurring = found.where("words is not null")

    before = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new_from = F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    hit = occurring.select("id", "start", "end").withColumn("new", F.greatest(F.col("end") - new_from, F.lit(0))).groupBy("id").agg(F.sum("new").alias("n_hit"))
    which = occurring.select("id", "words").distinct().join(windows, "words").groupBy("id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    hits = hit.join(which, hit["id"].eqNullSafe(which["id"])).select(hit["id"].alias("_id"), "n_hit", "items")
    return found.where("words is null").join(hits, F.col("id").eqNullSafe(F.col("_id")), "left").select(
        "id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, width: int = 10, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that contain a benchmark window."""
    keyed = with_keys(docs, id_col, text)
    hit = as_table(_hits(keyed.select(F.col("_key").alias("id"), F.col(text).alias("text")), items, width).where("n_hit > 0").select(F.col("id").alias("_hit")), "contaminated")
    return keyed.join(broadcast_if_small(hit), F.col("_key") == F.col("_hit"), "left_anti").select(*docs.columns)
