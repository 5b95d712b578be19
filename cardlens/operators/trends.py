"""How merchants change over time: daily volume, returning customers by cohort,
and a period against the one before it.

All three aggregate unique authorizations to a small grain (merchant and day,
customer, merchant) with partial sums in every map task, so a busy merchant or
card sends one row per task through the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions import exact
from cardlens.operators import base
from cardlens.operators.filters import between_dates, date_window
from cardlens.sources.tables import PaymentTables


def merchant_daily_volume(t: PaymentTables) -> DataFrame:
    """Authorizations, approved volume and declines per merchant and calendar day with any."""
    ua = base.authorizations(t, ["merchant_id", "amount", "auth_status", "transaction_time"])
    timed = ua.where(F.col("merchant_id").isNotNull() & F.col("transaction_time").isNotNull())
    return timed.groupBy("merchant_id", F.to_date("transaction_time").alias("day")).agg(
        F.count("*").alias("authorizations"),
        F.coalesce(F.sum(F.when(base.status_is("approved"), F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("approved_volume"),
        F.count_if(base.status_is("declined")).alias("declines"),
    )


def cohort_retention(t: PaymentTables) -> DataFrame:
    """Share of each merchant's new customers of a month that are active in that and later months.

    A customer (merchant and masked card) belongs to the month of its first
    authorization. Months in which nobody of a cohort returns have no row.
    """
    ua = base.authorizations(t, ["merchant_id", "card_number_masked", "transaction_time"]).dropna()
    month = F.year("transaction_time") * 12 + F.month("transaction_time") - 1
    # A customer's set has one entry per month of the data, however often the card is used.
    months = ua.groupBy("merchant_id", "card_number_masked").agg(F.collect_set(month).alias("months"))
    seen = months.select("merchant_id", F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    active = seen.groupBy("merchant_id", "cohort", "month").agg(F.count("*").alias("active_customers"))
    since = F.col("month") - F.col("cohort")
    size = F.max(F.when(since == 0, F.col("active_customers"))).over(Window.partitionBy("merchant_id", "cohort"))
    return active.withColumn("cohort_customers", size).select(
        "merchant_id",
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        since.alias("months_since"),
        "cohort_customers",
        "active_customers",
        exact.rate(F.col("active_customers"), F.col("cohort_customers")).alias("retention_rate"),
    )


def _share_change(part: str) -> Column:
    """Percentage points between two shares, as one exact fraction rounded once; null if either has no base."""
    n, before = F.col("authorizations").cast(exact.WIDE), F.col("previous_authorizations").cast(exact.WIDE)
    change = F.col(part) * before - F.col(f"previous_{part}") * n
    return exact.from_hundredths(exact.round_div(change * 10000, n * before))


def period_over_period(t: PaymentTables, start: dt.date, end: dt.date) -> DataFrame:
    """Volume and approval, decline and fraud rates of every merchant against the period before.

    The previous period is as long as the given one (both dates included) and
    ends the day before it starts. Fraud counts by the date of the sale.
    """
    before = start - (end - start) - dt.timedelta(days=1)
    facts = base.auth_facts(
        t.replace(auths=between_dates(t.auths, before, end)), ["merchant_id", "amount", "auth_status", "transaction_time"]
    )
    measures = []
    for prefix, inside in (("", date_window(start, end)), ("previous_", ~date_window(start, end))):
        measures += [
            F.count_if(inside).alias(f"{prefix}authorizations"),
            F.sum(F.when(inside, F.col("amount"))).alias(f"{prefix}volume"),
            F.count_if(inside & base.status_is("approved")).alias(f"{prefix}approved"),
            F.count_if(inside & base.status_is("declined")).alias(f"{prefix}declined"),
            F.count_if(inside & (F.col("events") > 0)).alias(f"{prefix}flagged"),
        ]
    sums = facts.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(*measures)
    m = t.merchants.select("merchant_id").join(sums, "merchant_id", "left")
    volume, earlier = [F.coalesce(c, F.lit(0)).cast("decimal(28,2)") for c in ("volume", "previous_volume")]
    growth = exact.round_div(exact.cents(volume - earlier) * 10000, exact.cents(earlier))
    return m.select(
        "merchant_id",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("authorizations", "previous_authorizations")],
        volume.alias("volume"),
        earlier.alias("previous_volume"),
        exact.from_hundredths(growth, 28).alias("volume_change_pct"),
        _share_change("approved").alias("approval_change"),
        _share_change("declined").alias("decline_change"),
        _share_change("flagged").alias("fraud_change"),
    )
