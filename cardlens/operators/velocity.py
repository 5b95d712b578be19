"""Cards tried unusually often at one merchant within an hour.

A window starts at any try and lasts an hour, so it touches at most two clock
hours. Tries are therefore grouped by merchant, card and clock hour, with each
hour also given the tries of the next one. That keeps every window whole
without sorting all tries of a busy card in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.operators import base
from cardlens.sources.tables import PaymentTables

_HOUR_FROM_HERE = """over (partition by merchant_id, card_number_masked, hour order by transaction_time
    range between current row and interval '59:59.999999' minute to second following)"""


def card_velocity_flags(t: PaymentTables, min_count: int = 5) -> DataFrame:
    """The fullest hour of every merchant and masked card with at least ``min_count`` tries in one.

    Recorded and blocked authorizations are tries, whatever their status. Of
    equally full hours the earliest counts.
    """
    if t.blocked is None:
        raise ValueError("this job needs the blocked_authorizations table")
    columns = ["merchant_id", "card_number_masked", "transaction_time", "amount"]
    recorded = base.authorizations(t, columns).select(*columns, F.lit(0).alias("blocked"))
    tries = recorded.unionByName(t.blocked.select(*columns, F.lit(1).alias("blocked"))).dropna(subset=columns[:3])
    # Tries at the same instant are in the same windows.
    instants = tries.groupBy(*columns[:3]).agg(
        F.count("*").alias("n"), F.sum("blocked").alias("n_blocked"), F.sum("amount").alias("amount")
    )
    hour = F.date_diff(F.to_date("transaction_time"), F.lit("1970-01-01").cast("date")) * 24 + F.hour("transaction_time")
    placed = instants.withColumn("own", hour).withColumn("hour", F.explode(F.array("own", F.col("own") - 1)))
    windows = placed.select(
        "merchant_id",
        "card_number_masked",
        (F.col("own") == F.col("hour")).alias("starts"),
        F.expr(f"sum(n) {_HOUR_FROM_HERE}").alias("peak_count"),
        F.col("transaction_time").alias("peak_start"),
        F.expr(f"sum(n_blocked) {_HOUR_FROM_HERE}").alias("peak_blocked"),
        F.expr(f"sum(amount) {_HOUR_FROM_HERE}").cast("decimal(28,2)").alias("peak_amount"),
    )
    order = F.struct(-F.col("peak_count"), "peak_start")
    best = F.min_by(F.struct("peak_count", "peak_start", "peak_blocked", "peak_amount"), order)
    full = windows.where(F.col("starts") & (F.col("peak_count") >= min_count))
    return full.groupBy("merchant_id", "card_number_masked").agg(best.alias("best")).select(
        "merchant_id", "card_number_masked", "best.*"
    )
