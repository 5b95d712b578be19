"""Exact duplicates by progressive refinement.

Texts are equal when they are identical after lower-casing A-Z. Documents are
grouped by length, then by a hash of their first characters, then by SHA-256 of
the whole text; each step looks only at groups that still hold several
documents. Grouping moves keys, never texts, and counts are combined before
the shuffle, so a text copied a billion times costs one row for each task.

Null counts as an empty text, and empty texts equal each other. Of equal texts
the document with the largest id stays. Rows that are equal in id and text are
one document; different texts that share an id, or have none, each count, and a
null id is the smallest.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cardlens.functions.lineage import as_table
from cardlens.llm.tables import broadcast_if_small, with_keys

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HEAD_CHARS = 64


def _digests(docs: DataFrame) -> DataFrame:
    """SHA-256 of each normalised text beside its keys."""
    keys = [f for f in docs.schema.fields if f.name != "text"]

    def run(batches):
        for batch in batches:
            lowered = pc.ascii_lower(batch.column("text"))
            made = pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in lowered], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in keys], made], names=[*[f.name for f in keys], "text_sha256"])

    return docs.select(*[f.name for f in keys], "text").mapInArrow(run, StructType([*keys, StructField("text_sha256", StringType())]))


def _in_groups(rows: DataFrame, by: list[str]) -> DataFrame:
    """Rows whose key several rows share."""
    shared = as_table(rows.groupBy(*by).count().where("count > 1").select(*by), "shared-keys")
    return rows.join(broadcast_if_small(shared), by, "left_semi")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", hash_unique: bool = False) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``text_sha256`` is null for documents already known to be unique, whose
    content is not hashed, unless ``hash_unique`` asks for it.
    """
    keyed = with_keys(docs.select(F.col(id_col).alias("name"), F.coalesce(text, F.lit("")).alias("text")), "name", "text")
    return _groups_by_key(keyed, hash_unique).select(F.col("name").alias(id_col), "keep_id", "group_size", "kept", "text_sha256")


def _groups_by_key(keyed: DataFrame, hash_unique: bool = False) -> DataFrame:
    """Groups of documents (``_key``, ``name``, ``text``), whose keys differ and are never null."""
    docs = keyed.select(F.col("_key").alias("id"), "name", "text")
    head = F.xxhash64(F.translate(F.substring("text", 1, HEAD_CHARS), UPPER, UPPER.lower()))
    keyed = docs.withColumns({"size": F.octet_length("text"), "head": head})
    if hash_unique:
        keys = as_table(_digests(keyed), "text-keys")
        candidates = _in_groups(_in_groups(keys, ["size"]), ["size", "head"])
    else:
        keys = as_table(keyed.drop("text"), "text-keys")
        ids = as_table(_in_groups(_in_groups(keys, ["size"]), ["size", "head"]).select("id"), "candidates")
        candidates = as_table(_digests(keyed.join(broadcast_if_small(ids), "id", "left_semi")), "candidate-digests")
    same = ["size", "head", "text_sha256"]
    groups = as_table(candidates.groupBy(*same).agg(F.max(F.struct("id", "name")).alias("keep"), F.count("*").alias("group_size")).where("group_size > 1"), "equal-texts")
    if not hash_unique:
        rest = keys.join(candidates.select("id"), "id", "left_anti")
        keys = candidates.unionByName(rest.withColumn("text_sha256", F.lit(None).cast("string")))
    return keys.join(broadcast_if_small(groups), same, "left").select(
        F.col("id").alias("_key"),
        "name",
        F.when(F.col("keep").isNull(), F.col("name")).otherwise(F.col("keep.name")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("keep.id") == F.col("id"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of equal texts, all columns kept."""
    keyed = with_keys(docs, id_col, text)
    named = keyed.select("_key", F.col("_key").alias("name"), F.coalesce(text, F.lit("")).alias("text"))
    dropped = as_table(_groups_by_key(named).where("not kept").select(F.col("_key").alias("_dropped")), "dropped-copies")
    return keyed.join(broadcast_if_small(dropped), F.col("_key") == F.col("_dropped"), "left_anti").select(*docs.columns)
