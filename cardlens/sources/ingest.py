"""Ingesting the payment tables: typed load, removal of re-delivered rows,
quarantine of rows that cannot be attributed, and clean output tables.

Per table, exact copies of an earlier row are dropped (a hash ``distinct``
over all columns, nulls equal), then rows failing validation are written to a
quarantine table with the table name and the reason, and the rest to the
clean table.  Outputs are written in overwrite mode, so a rerun on the same
input replaces them with the same rows instead of appending.  Nothing else is
rejected: null amounts, times and statuses, unknown codes, orphan references
and odd text pass unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.sources.tables import DATE_PARTITION, read_table

INGESTED = ("merchants", "authorization_transactions", "fraud_events", "settlement_transactions")

# Validation rule per table: (predicate for a failing row, reason recorded in the quarantine).
RULES: dict[str, tuple[str, str] | None] = {
    "merchants": None,
    "authorization_transactions": ("merchant_id IS NULL", "missing merchant_id"),
    "fraud_events": ("auth_id IS NULL", "missing auth_id"),
    "settlement_transactions": ("auth_id IS NULL", "missing auth_id"),
}


def _failing(name: str) -> Column:
    rule = RULES[name]
    return F.expr(rule[0]) if rule else F.lit(False)


def split_table(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)`` rows of one table after dropping exact copies."""
    unique = df.distinct()
    bad = _failing(name)
    reason = RULES[name][1] if RULES[name] else ""
    quarantined = unique.where(bad).withColumn("table_name", F.lit(name)).withColumn("reason", F.lit(reason))
    return unique.where(~bad), quarantined


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per table without writing: rows read, copies dropped, quarantined, written."""
    parts = []
    for name in INGESTED:
        src = read_table(spark, tables_dir, name)
        bad = _failing(name)
        read = src.agg(F.count("*").alias("rows_read")).withColumn("_k", F.lit(name))
        uniq = (
            src.distinct()
            .agg(F.count("*").alias("_unique"), F.count_if(bad).alias("quarantined"))
            .withColumn("_k", F.lit(name))
        )
        parts.append(read.join(uniq, "_k"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.col("_k").alias("table_name"),
        "rows_read",
        (F.col("rows_read") - F.col("_unique")).alias("duplicates_dropped"),
        "quarantined",
        (F.col("_unique") - F.col("quarantined")).alias("rows_written"),
    )


def ingest_payment_tables(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Load, de-duplicate, validate and write the payment tables.

    With ``out`` set, writes ``out/clean/<table>.parquet`` and
    ``out/quarantine/<table>.parquet`` (Parquet folders, replacing earlier
    runs) and reports counts read back from what was written.  Without
    ``out`` the report is computed without writing.  The clean folder loads
    with ``load_tables(spark, out + "/clean", deduplicated=True)``.
    """
    if out is None:
        return ingest_report(spark, tables_dir)
    reports = []
    for name in INGESTED:
        src = read_table(spark, tables_dir, name)
        clean, quarantined = split_table(src, name)
        clean_path = os.path.join(out, "clean", f"{name}.parquet")
        bad_path = os.path.join(out, "quarantine", f"{name}.parquet")
        if name == "authorization_transactions":
            # Partitioned by sale month so date-range jobs read only the months
            # they need.  Range-partitioning on (month, auth_id) first gives each
            # task a contiguous slice -- a busy month is split across tasks, and
            # a task writes one or two month folders instead of every month.
            clean = clean.withColumn(DATE_PARTITION, F.trunc(F.to_date("transaction_time"), "month"))
            clean = clean.repartitionByRange(F.col(DATE_PARTITION), F.col("auth_id"))
            clean.write.mode("overwrite").partitionBy(DATE_PARTITION).parquet(clean_path)
        else:
            clean.write.mode("overwrite").parquet(clean_path)
        quarantined.write.mode("overwrite").parquet(bad_path)
        written = spark.read.parquet(clean_path).agg(F.count("*").alias("rows_written"))
        held = spark.read.parquet(bad_path).agg(F.count("*").alias("quarantined"))
        read = src.agg(F.count("*").alias("rows_read"))
        row = read.withColumn("_k", F.lit(1)).join(held.withColumn("_k", F.lit(1)), "_k").join(
            written.withColumn("_k", F.lit(1)), "_k"
        )
        reports.append(
            row.select(
                F.lit(name).alias("table_name"),
                "rows_read",
                (F.col("rows_read") - F.col("quarantined") - F.col("rows_written")).alias("duplicates_dropped"),
                "quarantined",
                "rows_written",
            )
        )
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result
