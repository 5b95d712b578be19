"""Sums per merchant and day, stored so that figures for any date range need no authorizations.

A day's row holds counts, volume and a sketch of the cards seen. Counts add up
exactly; sketches merge, so distinct customers can be told for any range too,
with a standard error below one percent. The table is partitioned by month. New
data replaces only the months it belongs to, so the work follows the new data,
and running a refresh again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions import exact
from cardlens.operators import base
from cardlens.operators.filters import between_dates
from cardlens.operators.health import by_preset
from cardlens.sources.tables import DATE_PARTITION, PaymentTables

SKETCH_BITS = 14
STORED = f"merchant_id long, day date, n long, approved long, declined long, flagged long, volume decimal(28,2), cards binary, {DATE_PARTITION} date"


def _month(time: str) -> F.Column:
    return F.trunc(F.col(time).cast("date"), "month")


def daily_sums(t: PaymentTables) -> DataFrame:
    """``merchant_id, day, n, approved, declined, flagged, volume, cards``; authorizations without a time have a null day.

    ``cards`` is a HyperLogLog sketch, null if no authorization names a card.
    """
    facts = base.auth_facts(t, ["auth_id", "merchant_id", "card_number_masked", "amount", "auth_status", "transaction_time"])
    return (
        facts.where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id", F.col("transaction_time").cast("date").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(base.status_is("approved")).alias("approved"),
            F.count_if(base.status_is("declined")).alias("declined"),
            F.count_if(F.col("events") > 0).alias("flagged"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("volume"),
            F.when(F.count("card_number_masked") > 0, F.hll_sketch_agg("card_number_masked", SKETCH_BITS)).alias("cards"),
        )
    )


def _write(days: DataFrame, folder: str, replace: str) -> None:
    dated = days.withColumn(DATE_PARTITION, _month("day"))
    # Sorted by month, a task writes one or two folders; a month of many merchants is spread over tasks.
    dealt = dated.repartitionByRange(F.col(DATE_PARTITION), F.col("merchant_id"))
    dealt.write.mode("overwrite").option("partitionOverwriteMode", replace).partitionBy(DATE_PARTITION).parquet(folder)


def stored_days(spark: SparkSession, folder: str) -> DataFrame:
    """The daily sums stored in ``folder``."""
    return spark.read.schema(STORED).parquet(folder)


def store_days(t: PaymentTables, folder: str) -> DataFrame:
    """Store the daily sums of all authorizations in ``folder``, in place of earlier ones, and return them."""
    _write(daily_sums(t), folder, "static")
    return stored_days(t.auths.sparkSession, folder)


def refresh_days(t: PaymentTables, folder: str, new_auths: DataFrame, new_frauds: DataFrame) -> DataFrame:
    """Renew the stored sums of those months that new rows belong to.

    ``t`` holds all data, the new rows included. A fraud event belongs to the
    month of the authorization it names. Only these months are read again.
    """
    named = t.auths.join(new_frauds.select("auth_id"), "auth_id", "left_semi")
    months = new_auths.select(_month("transaction_time").alias(DATE_PARTITION)).union(named.select(_month("transaction_time"))).distinct()
    # A row for each calendar month at most.
    found = [row[DATE_PARTITION] for row in months.collect()]
    if not found:
        return stored_days(t.auths.sparkSession, folder)
    # On tables partitioned by month, only the folders of these months are opened.
    month = F.col(DATE_PARTITION) if DATE_PARTITION in t.auths.columns else _month("transaction_time")
    changed = month.isin([m for m in found if m is not None])
    if None in found:
        changed = changed | month.isNull()
    _write(daily_sums(t.replace(auths=t.auths.where(changed))), folder, "dynamic")
    return stored_days(t.auths.sparkSession, folder)


def customers_between(days: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """``merchant_id, customers``: about how many cards each merchant saw between two dates, both included; either may be open."""
    merged = between_dates(days, start, end, "day").groupBy("merchant_id").agg(F.hll_union_agg("cards").alias("cards"))
    return merged.select("merchant_id", F.coalesce(F.hll_sketch_estimate("cards"), F.lit(0)).alias("customers"))


def activity_by_period(days: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Authorizations, volume, approval rate and approximate customers of each merchant in each preset with activity."""
    measures = {
        "authorizations": lambda inside: F.sum(F.when(inside, F.col("n")).otherwise(0)),
        "approved": lambda inside: F.sum(F.when(inside, F.col("approved")).otherwise(0)),
        "total_volume": lambda inside: F.sum(F.when(inside, F.col("volume"))).cast("decimal(28,2)"),
        "customers": lambda inside: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(inside, F.col("cards")))), F.lit(0)),
    }
    return by_preset(days, as_of, measures, "day").where("authorizations > 0").select(
        "merchant_id", "preset", "authorizations", "total_volume", exact.rate(F.col("approved"), F.col("authorizations")).alias("approval_rate"), "customers"
    )
