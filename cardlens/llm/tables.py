"""Helpers shared by the text operators: one row or one key per document, size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from cardlens.functions.lineage import as_table

# A row of a broadcast lookup table holds a few longs, so this many rows stay
# near 100 MB on each executor.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a stored table for broadcast when its counted rows are within the bound.

    A larger table is returned as it is, and Spark then joins it by shuffling.
    The table should be stored already: counting it reads file footers only.
    """
    return F.broadcast(table) if table.count() <= rows else table


def has_own_ids(docs: DataFrame, id_col: str) -> bool:
    """Whether every row has an id that no other row has; this counts the id column alone."""
    return not docs.groupBy(id_col).count().where((F.col("count") > 1) | F.col(id_col).isNull()).limit(1).take(1)


def with_keys(docs: DataFrame, id_col: str, text: str, nulls_last: bool = False) -> DataFrame:
    """``docs`` with a ``_key`` that no two documents share, in the order of their ids.

    Rows are one document if they have the same id and the same text; the
    smallest of them stays. Different texts under one id are different
    documents, and so is every row without an id. Ids that are unique and not
    null, which a count over the id column alone confirms, are the keys
    themselves. Otherwise documents are sorted by id and numbered.
    """
    if has_own_ids(docs, id_col):
        return docs.withColumn("_key", F.col(id_col))
    # Stored before they are dealt out, so that a task that runs again sees the same places.
    placed = as_table(docs.withColumn("_place", F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())), "placed-documents")
    rest = [c for c in docs.columns if c not in (id_col, text)]
    single = placed.groupBy(id_col, text, "_place").agg(F.min(F.struct("_place", *rest)).alias("_row"))
    by_id = F.col(id_col).asc_nulls_last() if nulls_last else F.col(id_col).asc_nulls_first()
    order = [by_id, F.xxhash64(text), F.col("_place")]
    dealt = single.repartitionByRange(*order).sortWithinPartitions(*order)
    columns = [F.col(c) if c in (id_col, text) else F.col("_row")[c].alias(c) for c in docs.columns]
    return as_table(dealt.select(*columns, F.monotonically_increasing_id().alias("_key")), "documents-with-keys")


def for_each_document(
    docs: DataFrame, id_col: str, text: str, operator: Callable[[DataFrame], DataFrame], refers: tuple[str, ...] = (), nulls_last: bool = False
) -> DataFrame:
    """Result of ``operator`` on documents (``id``, ``text``), for operators that tell documents apart by id.

    Documents that share an id, or have none, go in under keys of their own
    (see :func:`with_keys`). In the result, their ids stand in ``id_col`` and in
    the columns ``refers``, which name other documents. Null texts go in as empty ones.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    if has_own_ids(docs, "id"):
        return operator(docs).withColumnRenamed("id", id_col)
    keyed = with_keys(docs, "id", "text", nulls_last)
    result = operator(keyed.select(F.col("_key").alias("id"), "text"))
    for column in ("id", *refers):
        names = keyed.select(F.col("_key").alias(column), F.col("id").alias("_name"))
        result = result.join(names, column).select(*[F.col("_name").alias(c) if c == column else F.col(c) for c in result.columns])
    return result.withColumnRenamed("id", id_col)
