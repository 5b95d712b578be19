"""The merchant dashboard: one row per merchant with eleven nested sections.

All sections are derived from sums that one pass over the authorizations
yields (:mod:`cardlens.operators.sums`). Only these sums are written, so no
section reads the authorizations again.  Lists
are collected per merchant only after the per-section aggregation has
reduced them to a bounded size (24 hours plus a null hour, the fraud types,
three segments, eight categories, three recommendations, two alerts).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.lineage import as_table, share
from cardlens.functions.together import together
from cardlens.operators import base, customers, fraud, health, rules
from cardlens.operators import industry as industry_mod
from cardlens.operators.filters import between_dates, for_merchants, period_bounds
from cardlens.operators.sums import Sums, add_up
from cardlens.sources.tables import PaymentTables

HEALTH_FIELDS = ["health_score", "approval_rate", "fraud_rate", "status"]
HOUR_FIELDS = ["hour", "transaction_count", "total_volume"]
SEGMENT_FIELDS = ["position", "segment", "count", "share_pct"]
FRAUD_FIELDS = ["fraud_type", "fraud_txns", "total_txns", "fraud_rate", "avg_risk_score", "pct_of_merchant_txns"]
BENCH_FIELDS = ["merchant_name", "mcc", "merchant_ticket", "industry_ticket", "performance_gap"]
PRICING_FIELDS = ["avg_ticket", "price_variance"]
TXN_FIELDS = ["approval_rate", "decline_rate"]
REPEAT_FIELDS = ["repeat_rate", "new_customer_rate", "total_customers"]
CATEGORY_FIELDS = ["mcc", "category", "total_revenue", "txn_count", "avg_ticket", "rank"]
REC_FIELDS = ["position", "type", "priority", "impact", "text"]
ALERT_FIELDS = ["position", "title", "message", "type"]

SECTIONS = [
    "health_score",
    "peak_hours",
    "customer_segments",
    "fraud_monitor",
    "benchmarks",
    "pricing_signal",
    "transaction_health",
    "repeat_analysis",
    "category_insights",
    "recommendations",
    "alerts",
]


def _single(df: DataFrame, name: str, fields: list[str]) -> DataFrame:
    return df.select("merchant_id", F.struct(*fields).alias(name))


def _listed(df: DataFrame, name: str, fields: list[str], sort_key: F.Column) -> DataFrame:
    """``merchant_id, name``: the rows of ``df`` as a list ordered by ``sort_key``."""
    keyed = df.select("merchant_id", F.struct(sort_key.alias("k"), F.struct(*fields).alias("v")).alias("e"))
    return keyed.groupBy("merchant_id").agg(
        F.sort_array(F.collect_list("e"))["v"].alias(name)
    )


def benchmarked(benchmark: DataFrame) -> DataFrame:
    """The section ``benchmarks``."""
    return _single(benchmark, "benchmarks", BENCH_FIELDS)


def recommended(recommendations: DataFrame) -> DataFrame:
    """The section ``recommendations``."""
    return _listed(recommendations, "recommendations", REC_FIELDS, F.col("position"))


def sections(
    t: PaymentTables,
    thresholds: rules.Thresholds = rules.DEFAULT,
    industry: DataFrame | None = None,
    compat: bool = False,
    sums: Sums | None = None,
) -> dict[str, DataFrame]:
    """Every dashboard section as a merchant-keyed DataFrame, derived from one set of sums.

    ``sums`` may supply stored sums, so that the authorizations are not read.
    ``industry`` optionally supplies the industry sums behind the benchmark
    (see :func:`cardlens.operators.industry.industry_sums`).  ``compat=True``
    uses the row-weighted health score and the code-and-description category
    join (see the ``compat`` modes of those operators) in the sections and
    in the rules built on them.
    """
    if compat and not t.auths_unique:
        t = t.replace(auths=as_table(base.authorizations(t), "unique_auths"), auths_unique=True)
    sums = sums or add_up(t)
    cards = customers.with_mean_spend(sums.cards)
    totals, counts = together(lambda: share(sums.totals()), lambda: share(customers.customer_counts(cards)))
    hs = health.health_scores(t, compat=True) if compat else health.health_scores(t, totals=totals)
    txn = health.transaction_health(t, totals=totals)
    pricing = health.pricing_signal(t, totals=totals)
    bench = industry_mod.industry_benchmark(t, industry if industry is not None else sums.industries(), totals=totals)
    segs = customers.customer_segments(t, cards=cards, counts=counts)
    repeat = customers.repeat_analysis(t, counts=counts)
    monitor = fraud.fraud_monitor(t, totals=totals, events=sums.events)
    hours = sums.hours.select("merchant_id", "hour", F.col("n").alias("transaction_count"), F.col("amount_sum").alias("total_volume"))
    figures = rules.Figures(health=hs, txn_health=txn, pricing=pricing, benchmark=bench, repeat=repeat, monitor=monitor)
    return {
        "health_score": _single(hs, "health_score", HEALTH_FIELDS),
        "peak_hours": _listed(
            hours, "peak_hours", HOUR_FIELDS,
            F.struct(F.col("hour").isNull(), F.col("hour")),
        ),
        "customer_segments": _listed(
            customers.segment_shares(t, segs), "customer_segments", SEGMENT_FIELDS, F.col("position")
        ),
        "fraud_monitor": _listed(
            monitor, "fraud_monitor", FRAUD_FIELDS, F.struct(F.col("fraud_type").isNotNull(), F.col("fraud_type"))
        ),
        "benchmarks": benchmarked(bench),
        "pricing_signal": _single(pricing, "pricing_signal", PRICING_FIELDS),
        "transaction_health": _single(txn, "transaction_health", TXN_FIELDS),
        "repeat_analysis": _single(repeat, "repeat_analysis", REPEAT_FIELDS),
        "category_insights": _listed(
            industry_mod.category_insights_compat(t) if compat else industry_mod.category_insights(t, sums=sums.codes),
            "category_insights",
            CATEGORY_FIELDS,
            F.col("rank"),
        ),
        "recommendations": recommended(rules.recommendations(t, thresholds, figures)),
        "alerts": _listed(rules.merchant_alerts(t, thresholds, figures), "alerts", ALERT_FIELDS, F.col("position")),
    }


LIST_SECTIONS = {
    "peak_hours",
    "customer_segments",
    "fraud_monitor",
    "category_insights",
    "recommendations",
    "alerts",
}


def merchant_dashboards(
    t: PaymentTables,
    ids: Iterable[int] | DataFrame | None = None,
    thresholds: rules.Thresholds = rules.DEFAULT,
    industry: DataFrame | None = None,
    compat: bool = False,
    sums: Sums | None = None,
) -> DataFrame:
    """One dashboard row per merchant (or per selected merchant id).

    With ``ids``, only the selected merchants' authorizations are read for
    the per-merchant sections (a list becomes a filter pushed to the scan),
    while industry sums and category names still use every merchant, so a
    selected merchant's row equals its row of the full build.  ``sums`` may
    supply the selected merchants' stored sums, together with ``industry``.
    """
    if ids is not None and sums is None:
        # Per-merchant sections only need the selected merchants' authorizations;
        # industry means still pool every merchant's.
        if industry is None:
            industry = industry_mod.industry_sums(t)
        t = t.replace(auths=for_merchants(t.auths, ids))
    parts = sections(t, thresholds, industry, compat, sums)
    out = t.merchants.select("merchant_id")
    for name in SECTIONS:
        out = out.join(parts[name], "merchant_id", "left")
    cols = []
    for name in SECTIONS:
        if name in LIST_SECTIONS:
            empty = F.array().cast(parts[name].schema[name].dataType)
            cols.append(F.coalesce(F.col(name), empty).alias(name))
        else:
            cols.append(F.col(name))
    result = out.select("merchant_id", *cols)
    return for_merchants(result, ids)


def merchant_dashboards_in_period(
    t: PaymentTables,
    preset: str = "30d",
    as_of: dt.date | str = "2025-12-31",
    thresholds: rules.Thresholds = rules.DEFAULT,
) -> DataFrame:
    """Dashboards built only from authorizations in a period preset ending on ``as_of``.

    Fraud events follow their authorization (they are matched to the kept
    authorizations only), and industry means use the same period.
    """
    return merchant_dashboards_between(t, *period_bounds(preset, as_of), thresholds)


def merchant_dashboards_between(
    t: PaymentTables,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    thresholds: rules.Thresholds = rules.DEFAULT,
) -> DataFrame:
    """Dashboards built only from authorizations between two dates, both included; either may be open."""
    return merchant_dashboards(t.replace(auths=between_dates(t.auths, start, end)), None, thresholds)


def export_json(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write one JSON document per row to ``path``, replacing what a previous run wrote there.

    Null fields are written as ``null`` rather than dropped.
    """
    out = df.repartition(partitions) if partitions else df
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
