"""Settlement lookups and totals, and feed-quality reports.

Settlements and authorizations meet on ``auth_id``.  Both sides are
de-duplicated by an aggregation keyed on ``auth_id`` (or on the whole
settlement row), so the join that follows is co-partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions import exact
from cardlens.operators import base
from cardlens.sources.tables import PaymentTables

SETTLEMENT_COLUMNS = [
    "auth_id",
    "settlement_amount",
    "settlement_currency",
    "settlement_date",
    "settlement_status",
    "network_fee",
]


# The currency in which authorizations are recorded.
REPORTING_CURRENCY = "USD"


def _is_complete() -> Column:
    """Settlement status says that the money has moved, in any case."""
    return F.lower("settlement_status").isin("settled", "completed")


def _settlements(t: PaymentTables) -> DataFrame:
    if t.settlements is None:
        raise ValueError("this job needs the settlement_transactions table")
    return t.settlements


def distinct_settlements(t: PaymentTables) -> DataFrame:
    """Settlement rows with exact repeats counted once (partitioned by ``auth_id``)."""
    return _settlements(t).select(*SETTLEMENT_COLUMNS).repartition("auth_id").distinct()


def chosen_settlements(t: PaymentTables) -> DataFrame:
    """One settlement per authorization id: latest date (nulls last), then
    status, amount, fee and currency ascending with nulls last."""
    w = Window.partitionBy("auth_id").orderBy(
        F.col("settlement_date").desc_nulls_last(),
        F.col("settlement_status").asc_nulls_last(),
        F.col("settlement_amount").asc_nulls_last(),
        F.col("network_fee").asc_nulls_last(),
        F.col("settlement_currency").asc_nulls_last(),
    )
    return distinct_settlements(t).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def settlement_status(t: PaymentTables, auth_ids: DataFrame | list[str] | None = None) -> DataFrame:
    """Settlement status of every authorization id (or of ``auth_ids``): the
    chosen settlement, or an error.

    ``auth_ids`` is a list of ids or a DataFrame with an ``auth_id`` column;
    both tables are narrowed to those ids (a semi join) before any shuffle.
    """
    if auth_ids is not None:
        ids = (
            auth_ids.select("auth_id")
            if isinstance(auth_ids, DataFrame)
            else t.spark.createDataFrame([(i,) for i in dict.fromkeys(auth_ids)], "auth_id string")
        )
        t = t.replace(
            auths=t.auths.join(ids, "auth_id", "left_semi"),
            settlements=_settlements(t).join(ids, "auth_id", "left_semi"),
        )
    ua = base.authorizations(t, ["auth_id", "merchant_id"])
    if auth_ids is not None:
        ua = ids.where(F.col("auth_id").isNotNull()).distinct().join(ua, "auth_id", "left")
    joined = ua.join(chosen_settlements(t).withColumn("_found", F.lit(True)), "auth_id", "left")
    found = F.col("_found").isNotNull()
    zero = F.lit(0).cast("decimal(18,2)")
    return joined.select(
        "auth_id",
        F.when(found, F.lit("success")).otherwise(F.lit("error")).alias("status"),
        "merchant_id",
        F.when(found, F.coalesce(F.col("settlement_amount"), zero)).alias("settlement_amount"),
        F.col("settlement_currency").alias("currency"),
        F.col("settlement_date").alias("date"),
        "settlement_status",
        F.when(found, F.coalesce(F.col("network_fee"), zero)).alias("network_fee"),
    )


def merchant_settlement_totals(t: PaymentTables) -> DataFrame:
    """Settled amounts and network fees per merchant, currency and status."""
    ua = base.authorizations(t, ["auth_id", "merchant_id"]).where(F.col("merchant_id").isNotNull())
    joined = distinct_settlements(t).join(ua, "auth_id")
    return joined.groupBy("merchant_id", "settlement_currency", "settlement_status").agg(
        F.count("*").alias("settlements"),
        F.sum("settlement_amount").cast("decimal(28,2)").alias("settled_amount"),
        F.sum("network_fee").cast("decimal(28,2)").alias("network_fees"),
    )


def orphan_settlements(t: PaymentTables) -> DataFrame:
    """Distinct settlement rows naming no known authorization, with their copy counts."""
    orphans = _settlements(t).join(t.auths.select("auth_id"), "auth_id", "left_anti")
    return orphans.groupBy(*SETTLEMENT_COLUMNS).agg(F.count("*").alias("copies"))


def duplicate_authorizations(t: PaymentTables) -> DataFrame:
    """Authorization ids delivered more than once, with the number of copies."""
    return (
        t.auths.groupBy("auth_id")
        .agg(F.max("merchant_id").alias("merchant_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )


def settlement_lag(t: PaymentTables, late_after: int = 3) -> DataFrame:
    """Days from sale to settlement per merchant and currency, with late and failed settlements.

    A settlement has a lag when it is complete and both dates are known; a
    settlement dated before its sale has a negative one. ``late_settlements``
    took more than ``late_after`` days.
    """
    ua = base.authorizations(t, ["auth_id", "merchant_id", "transaction_time"]).where(F.col("merchant_id").isNotNull())
    lag = F.when(_is_complete(), F.date_diff("settlement_date", F.to_date("transaction_time")))
    rows = distinct_settlements(t).join(ua, "auth_id").select(
        "merchant_id", F.upper("settlement_currency").alias("currency"), "settlement_status", lag.alias("lag")
    )
    sums = rows.groupBy("merchant_id", "currency").agg(
        F.count("*").alias("settlements"),
        F.count("lag").alias("timed_settlements"),
        F.sum("lag").alias("days"),
        F.max("lag").alias("max_lag_days"),
        F.count_if(F.col("lag") > late_after).alias("late_settlements"),
        F.count_if(F.lower("settlement_status") == "failed").alias("failed_settlements"),
    )
    return sums.select(
        "merchant_id",
        "currency",
        "settlements",
        "timed_settlements",
        exact.from_hundredths(exact.round_div(F.col("days") * 100, F.col("timed_settlements"))).alias("mean_lag_days"),
        "max_lag_days",
        "late_settlements",
        "failed_settlements",
    )


def settlement_reconciliation(t: PaymentTables) -> DataFrame:
    """Every discrepancy between authorizations and their complete settlements, one row per finding.

    ``unsettled``: approved but never settled; ``not_approved``: settled all the
    same; ``settled_again``: settled more than once; ``amount_differs``: settled
    once, in the reporting currency, for another amount;
    ``unknown_authorization``: settled, but no such authorization exists.
    """
    complete = (
        distinct_settlements(t)
        .where(_is_complete())
        .groupBy("auth_id")
        .agg(
            F.count("*").alias("complete_settlements"),
            # Used only where there is one settlement, whose values these then are.
            F.max("settlement_amount").alias("settled"),
            F.max(F.upper("settlement_currency")).alias("currency"),
        )
    )
    ua = base.authorizations(t, ["auth_id", "merchant_id", "amount", "auth_status"]).withColumn("known", F.lit(True))
    both = ua.join(complete, "auth_id", "full").withColumn(
        "complete_settlements", F.coalesce("complete_settlements", F.lit(0).cast("long"))
    )
    known, n = F.col("known").isNotNull(), F.col("complete_settlements")
    approved = F.coalesce(base.status_is("approved"), F.lit(False))
    differs = known & (n == 1) & (F.col("currency") == REPORTING_CURRENCY) & (F.col("settled") != F.col("amount"))
    findings = F.array_compact(
        F.array(
            F.when(known & approved & (n == 0), F.lit("unsettled")),
            F.when(known & ~approved & (n > 0), F.lit("not_approved")),
            F.when(known & (n > 1), F.lit("settled_again")),
            F.when(differs, F.lit("amount_differs")),
            F.when(~known, F.lit("unknown_authorization")),
        )
    )
    difference = (F.col("settled") - F.col("amount")).cast("decimal(18,2)")
    return both.select("auth_id", F.explode(findings).alias("finding"), "merchant_id", "amount", n, difference.alias("d")).select(
        "auth_id",
        "finding",
        "merchant_id",
        "amount",
        "complete_settlements",
        F.when(F.col("finding") == "amount_differs", F.col("d")).alias("difference"),
    )
