"""Fraud views: per-merchant monitor by fraud type, readable breakdown,
platform breakdown, latest high-risk alerts and unmatched events.

Fraud events are a small fraction of authorizations.  They are joined to
unique authorizations on ``auth_id``; the authorization side is already
partitioned by ``auth_id`` from de-duplication, so only events move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions import exact
from cardlens.functions.text import is_blank, title_label
from cardlens.operators import base
from cardlens.sources.tables import PaymentTables

ALERT_TYPE = "struct<fraud_type:string,risk_score:int,reason:string,detected_time:timestamp_ntz>"


def event_totals(matches: DataFrame) -> DataFrame:
    """Number of events and sums of their scores by merchant and fraud type."""
    return (
        matches.where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id", "fraud_type")
        .agg(
            F.count("*").alias("fraud_txns"),
            F.sum("risk_score").alias("risk_sum"),
            F.count("risk_score").alias("risk_n"),
        )
    )


def fraud_monitor(t: PaymentTables, totals: DataFrame | None = None, events: DataFrame | None = None) -> DataFrame:
    """Event counts, rates and mean risk by fraud type for every active merchant.

    Each authorization contributes one row per fraud event (of that event's
    type) or, when clean, one row of null type; the null-type group is
    shared with events whose type is null.  ``fraud_txns`` counts events,
    ``total_txns`` matched rows, and ``pct_of_merchant_txns`` relates events
    to the merchant's authorizations.

    Computed without expanding authorizations: typed rows come from the
    event join, and the clean-authorization count (authorizations minus
    flagged ones) is added to the null-type group by a union and a second
    small aggregation.  ``totals`` may supply precomputed merchant totals
    with ``n`` and ``flagged``, and ``events`` precomputed :func:`event_totals`.
    """
    if totals is None:
        totals = base.merchant_totals(base.auth_facts(t, ["auth_id", "merchant_id"]))
    if events is None:
        events = event_totals(base.fraud_matches(t))
    events = events.withColumn("clean", F.lit(0).cast("long"))
    clean = totals.select(
        "merchant_id",
        F.lit(None).cast("string").alias("fraud_type"),
        F.lit(0).cast("long").alias("fraud_txns"),
        F.lit(None).cast("long").alias("risk_sum"),
        F.lit(0).cast("long").alias("risk_n"),
        (F.col("n") - F.col("flagged")).alias("clean"),
    )
    groups = (
        events.unionByName(clean)
        .groupBy("merchant_id", "fraud_type")
        .agg(
            F.sum("fraud_txns").alias("fraud_txns"),
            F.sum("clean").alias("clean"),
            F.sum("risk_sum").alias("risk_sum"),
            F.sum("risk_n").alias("risk_n"),
        )
        .withColumn("total_txns", F.col("fraud_txns") + F.col("clean"))
        .where(F.col("total_txns") > 0)
    )
    return groups.join(totals.select("merchant_id", "n"), "merchant_id").select(
        "merchant_id",
        "fraud_type",
        "fraud_txns",
        "total_txns",
        exact.rate(F.col("fraud_txns"), F.col("total_txns")).alias("fraud_rate"),
        (F.col("risk_sum").cast("double") / F.col("risk_n")).alias("avg_risk_score"),
        exact.rate(F.col("fraud_txns"), F.col("n")).alias("pct_of_merchant_txns"),
    )


def _breakdown_columns(cases: str, avg: str) -> list:
    risk = F.coalesce(F.round(F.col(avg), 0), F.lit(0.0)).cast("int")
    return [
        title_label(F.col("fraud_type")).alias("label"),
        F.col(cases).alias("cases"),
        risk.alias("risk"),
        (risk > 85).alias("severe"),
    ]


def fraud_breakdown(t: PaymentTables, monitor: DataFrame | None = None) -> DataFrame:
    """Typed fraud groups per merchant with a readable label, whole-number risk and a severity flag."""
    m = monitor if monitor is not None else fraud_monitor(t)
    return m.where(~is_blank(F.col("fraud_type"))).select(
        "merchant_id", "fraud_type", *_breakdown_columns("fraud_txns", "avg_risk_score")
    )


def platform_fraud_breakdown(t: PaymentTables) -> DataFrame:
    """Fraud cases and mean risk by type pooled over all merchants (matched events only)."""
    pooled = (
        base.fraud_matches(t)
        .where(~is_blank(F.col("fraud_type")))
        .groupBy("fraud_type")
        .agg(F.count("*").alias("cases_n"), F.avg("risk_score").alias("avg_risk_score"))
    )
    cols = _breakdown_columns("cases_n", "avg_risk_score")
    return pooled.select("fraud_type", cols[0], cols[1], "avg_risk_score", cols[2], cols[3])


def fraud_alerts(t: PaymentTables, above: int = 70, k: int = 5) -> DataFrame:
    """Each merchant's ``k`` most recent fraud events scoring strictly above ``above``.

    Order: detection time descending with null times first, then
    ``fraud_id``.  The count is taken after the limit.  Every merchant gets a
    row; merchants without candidates get 0 and an empty list.
    """
    return alert_lists(t.merchants, top_alerts(base.fraud_matches(t), above, k))


def top_alerts(matches: DataFrame, above: int = 70, k: int = 5) -> DataFrame:
    """The ``k`` latest matched events above ``above`` per merchant, with their rank ``rn``.

    The ``row_number() <= k`` filter plans as a window group limit, which
    keeps only the top ``k`` per merchant inside each task before the
    shuffle, so a merchant with millions of events ships ``k`` rows per task.
    Top-k lists merge: the top ``k`` of a union is the top ``k`` of the
    union of the parts' top ``k``, which the streaming job relies on.
    """
    cand = matches.where(F.col("merchant_id").isNotNull() & (F.col("risk_score") > above))
    w = Window.partitionBy("merchant_id").orderBy(F.col("detected_time").desc_nulls_first(), F.col("fraud_id").asc())
    return (
        cand.select("merchant_id", "fraud_id", "fraud_type", "risk_score", "fraud_reason", "detected_time")
        .withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= k)
    )


def alert_lists(merchants: DataFrame, top: DataFrame) -> DataFrame:
    """``merchant_id, critical_fraud_alerts_count, alerts`` for every merchant from ranked alerts."""
    lists = top.groupBy("merchant_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("rn"),
                    F.struct(
                        F.col("fraud_type"),
                        F.col("risk_score"),
                        F.col("fraud_reason").alias("reason"),
                        F.col("detected_time"),
                    ).alias("alert"),
                )
            )
        ).alias("ranked")
    )
    joined = merchants.select("merchant_id").join(lists, "merchant_id", "left")
    alerts = F.coalesce(F.transform("ranked", lambda x: x["alert"]), F.array().cast(f"array<{ALERT_TYPE}>"))
    return joined.select(
        "merchant_id",
        F.size(alerts).cast("int").alias("critical_fraud_alerts_count"),
        alerts.alias("alerts"),
    )


def unmatched_fraud_events(t: PaymentTables) -> DataFrame:
    """Fraud events whose ``auth_id`` names no authorization (exact text)."""
    ids = t.auths.select("auth_id")
    return t.frauds.join(ids, "auth_id", "left_anti").select(
        "fraud_id", "auth_id", "fraud_type", "risk_score", "detected_time"
    )
