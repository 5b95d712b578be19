"""Merchant health: health score, transaction health, pricing signal,
lifetime performance, platform summary and the same figures by period.

All rates come from exact counts (see :mod:`cardlens.functions.exact`).
Per-merchant figures are one aggregation of unique authorizations keyed by
merchant, followed by a join to the merchant-grain dimension, so the only
fact-sized shuffle is the authorization de-duplication.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions import exact
from cardlens.operators import base
from cardlens.operators.filters import PRESETS, date_window, period_bounds
from cardlens.sources.tables import PaymentTables


def _merchant_ids(t: PaymentTables) -> DataFrame:
    return t.merchants.select("merchant_id")


def health_counts(t: PaymentTables) -> DataFrame:
    """``merchant_id, n, approved, flagged`` over unique authorizations."""
    facts = base.auth_facts(t, ["auth_id", "merchant_id", "auth_status"])
    return base.merchant_totals(facts).select("merchant_id", "n", "approved", "flagged")


def health_scores(t: PaymentTables, compat: bool = False, totals: DataFrame | None = None) -> DataFrame:
    """Health score and band for every merchant.

    score = 55 + 0.3 * approval_rate - 0.2 * fraud_rate; Good from 80, Fair
    from 60, else Poor, judged on the exact score.  Idle merchants score 55.

    With ``compat=True`` every input row counts, repeats included, and each
    row is weighted by ``max(1, e)`` where ``e`` is its number of fraud
    events, as a left join of authorizations to fraud events counts them.

    ``totals`` may supply precomputed :func:`cardlens.operators.base.merchant_totals`
    (with ``flagged``) shared with other sections.
    """
    if compat:
        rows = t.auths.select("auth_id", "merchant_id", "auth_status").join(
            base.fraud_counts(t.frauds), "auth_id", "left"
        )
        e = F.coalesce(F.col("events"), F.lit(0))
        w = F.greatest(e, F.lit(1))
        counts = (
            rows.where(F.col("merchant_id").isNotNull())
            .groupBy("merchant_id")
            .agg(
                F.sum(w).alias("n"),
                F.sum(F.when(base.status_is("approved"), w).otherwise(0)).alias("approved"),
                F.sum(e).alias("flagged"),
            )
        )
    elif totals is not None:
        counts = totals.select("merchant_id", "n", "approved", "flagged")
    else:
        counts = health_counts(t)
    joined = _merchant_ids(t).join(counts, "merchant_id", "left")
    return joined.select(
        "merchant_id", *exact.health_columns(F.col("n"), F.col("approved"), F.col("flagged"))
    )


def transaction_health(t: PaymentTables, totals: DataFrame | None = None) -> DataFrame:
    """Approval and decline rates of every merchant with authorizations."""
    if totals is None:
        totals = base.merchant_totals(base.authorizations(t, ["merchant_id", "auth_status"]))
    return totals.select(
        "merchant_id",
        exact.rate(F.col("approved"), F.col("n")).alias("approval_rate"),
        exact.rate(F.col("declined"), F.col("n")).alias("decline_rate"),
    )


def pricing_signal(t: PaymentTables, totals: DataFrame | None = None) -> DataFrame:
    """Mean ticket and the sample standard deviation of amounts per merchant.

    ``price_variance`` is, despite its name, the standard deviation, null
    below two non-null amounts.
    """
    if totals is None:
        totals = base.merchant_totals(base.authorizations(t, ["merchant_id", "amount"]))
    return totals.select(
        "merchant_id",
        exact.mean_money(F.col("amount_sum"), F.col("amount_n")).alias("avg_ticket"),
        F.round(F.col("amount_sd"), 2).alias("price_variance"),
    )


def merchant_performance(t: PaymentTables, compat: bool = False) -> DataFrame:
    """Stored merchant profile with lifetime count, volume and approval rate.

    ``compat=True`` counts every input row (repeats included) and treats only
    the exact text ``APPROVED`` as approved.
    """
    if compat:
        totals = (
            t.auths.where(F.col("merchant_id").isNotNull())
            .groupBy("merchant_id")
            .agg(
                F.count("*").alias("n"),
                F.count_if(F.col("auth_status") == "APPROVED").alias("approved"),
                F.sum("amount").alias("amount_sum"),
            )
        )
    else:
        totals = base.merchant_totals(base.authorizations(t, ["merchant_id", "amount", "auth_status"]))
    m = t.merchants.join(totals, "merchant_id", "left")
    return m.select(
        "merchant_id",
        "merchant_name",
        F.col("merchant_category").alias("category"),
        F.coalesce(F.col("avg_ticket_size"), F.lit(0).cast("decimal(18,2)")).alias("avg_ticket_size"),
        "risk_level",
        F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("transaction_count"),
        F.coalesce(F.col("amount_sum"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("total_volume"),
        exact.rate(F.col("approved"), F.col("n")).alias("approval_rate"),
    )


def _one_row_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def platform_health(t: PaymentTables) -> DataFrame:
    """One platform-wide row: merchants, active merchants, authorizations,
    volume, and approval, decline and fraud rates over all authorizations."""
    facts = base.auth_facts(t, ["auth_id", "merchant_id", "amount", "auth_status"])
    auth_side = facts.agg(
        F.count("*").alias("authorizations"),
        F.sum("amount").cast("decimal(28,2)").alias("total_volume"),
        F.count_if(base.status_is("approved")).alias("approved"),
        F.count_if(base.status_is("declined")).alias("declined"),
        F.count_if(F.col("events") > 0).alias("flagged"),
    )
    active_ids = facts.where(F.col("merchant_id").isNotNull()).select("merchant_id").distinct()
    merchant_side = (
        t.merchants.select("merchant_id")
        .join(active_ids.withColumn("_active", F.lit(1)), "merchant_id", "left")
        .agg(F.count("*").alias("merchants"), F.count("_active").alias("active_merchants"))
    )
    joined = _one_row_key(merchant_side).join(_one_row_key(auth_side), "_one")
    return joined.select(
        "merchants",
        "active_merchants",
        "authorizations",
        "total_volume",
        exact.rate(F.col("approved"), F.col("authorizations")).alias("approval_rate"),
        exact.rate(F.col("declined"), F.col("authorizations")).alias("decline_rate"),
        exact.rate(F.col("flagged"), F.col("authorizations")).alias("fraud_rate"),
    )


def monthly_health_scores(t: PaymentTables) -> DataFrame:
    """Health score per active merchant and calendar month (first day of the month)."""
    facts = base.auth_facts(t, ["auth_id", "merchant_id", "auth_status", "transaction_time"])
    monthly = (
        facts.where(F.col("merchant_id").isNotNull() & F.col("transaction_time").isNotNull())
        .withColumn("month", F.trunc(F.col("transaction_time").cast("date"), "month"))
        .groupBy("merchant_id", "month")
        .agg(
            F.count("*").alias("n"),
            F.count_if(base.status_is("approved")).alias("approved"),
            F.count_if(F.col("events") > 0).alias("flagged"),
        )
    )
    return monthly.select(
        "merchant_id", "month", *exact.health_columns(F.col("n"), F.col("approved"), F.col("flagged"))
    )


def by_preset(rows: DataFrame, as_of: dt.date | str, measures: dict[str, Callable[[F.Column], F.Column]], time: str) -> DataFrame:
    """``merchant_id, preset`` and each measure inside the preset, in one pass.

    A measure is an aggregate that takes the condition for a row to count.
    Instead of filtering the rows six times, every preset becomes a
    conditional aggregate; merchants without any row are left out.
    """
    aggs = []
    for preset in PRESETS:
        inside = date_window(*period_bounds(preset, as_of), time)
        for name, measure in measures.items():
            aggs.append(measure(inside).alias(f"{name}__{preset}"))
    per_merchant = rows.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(*aggs)
    periods = F.array(
        *[
            F.struct(
                F.lit(p).alias("preset"),
                *[F.col(f"{name}__{p}").alias(name) for name in measures],
            )
            for p in PRESETS
        ]
    )
    return per_merchant.select("merchant_id", F.inline(periods))


def _counted(condition: F.Column) -> Callable[[F.Column], F.Column]:
    return lambda inside: F.count_if(inside & condition)


def _summed(column: str) -> Callable[[F.Column], F.Column]:
    return lambda inside: F.sum(F.when(inside, F.col(column)).otherwise(0))


def health_by_period(t: PaymentTables, as_of: dt.date | str = "2025-12-31", days: DataFrame | None = None) -> DataFrame:
    """Health scores of every merchant for each preset ending on ``as_of``.

    ``days`` may supply stored daily sums (:mod:`cardlens.plans.daily`); the
    authorizations are then not read.
    """
    if days is not None:
        counts = by_preset(days, as_of, {c: _summed(c) for c in ("n", "approved", "flagged")}, "day")
    else:
        facts = base.auth_facts(t, ["auth_id", "merchant_id", "auth_status", "transaction_time"])
        conditions = {"n": F.lit(True), "approved": base.status_is("approved"), "flagged": F.col("events") > 0}
        counts = by_preset(facts, as_of, {name: _counted(c) for name, c in conditions.items()}, "transaction_time")
    presets = F.array(*[F.lit(p) for p in PRESETS])
    grid = _merchant_ids(t).select("merchant_id", F.explode(presets).alias("preset"))
    joined = grid.join(counts, ["merchant_id", "preset"], "left")
    return joined.select(
        "merchant_id", "preset", *exact.health_columns(F.col("n"), F.col("approved"), F.col("flagged"))
    )


def transaction_health_by_period(t: PaymentTables, as_of: dt.date | str = "2025-12-31", days: DataFrame | None = None) -> DataFrame:
    """Approval and decline rates per merchant for each preset with activity; ``days`` as in :func:`health_by_period`."""
    if days is not None:
        counts = by_preset(days, as_of, {c: _summed(c) for c in ("n", "approved", "declined")}, "day")
    else:
        ua = base.authorizations(t, ["merchant_id", "auth_status", "transaction_time"])
        conditions = {"n": F.lit(True), "approved": base.status_is("approved"), "declined": base.status_is("declined")}
        counts = by_preset(ua, as_of, {name: _counted(c) for name, c in conditions.items()}, "transaction_time")
    return counts.where(F.col("n") > 0).select(
        "merchant_id",
        "preset",
        exact.rate(F.col("approved"), F.col("n")).alias("approval_rate"),
        exact.rate(F.col("declined"), F.col("n")).alias("decline_rate"),
    )
