"""Rule-based recommendations, alerts, notifications and risk summaries.

Rules are column expressions over merchant-grain figures: each candidate row
is a ``when(condition, struct(...))`` in a fixed order, nulls are removed with
``array_compact`` and the survivors are numbered by ``posexplode``.  The
figures come from the other operators, joined on ``merchant_id``; all joins
here are between merchant-grain tables.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.lineage import share
from cardlens.functions.text import is_blank, two_places, whole_text
from cardlens.operators import base, customers, fraud, health, industry
from cardlens.sources.tables import PaymentTables


@dataclass(frozen=True)
class Thresholds:
    """Rule thresholds in percent; every comparison is strict."""

    fraud: float = 3
    decline: float = 15
    repeat: float = 30
    approval: float = 85


DEFAULT = Thresholds()


def _zero_rate() -> F.Column:
    return F.lit(0).cast("decimal(10,2)")


def _zero_money() -> F.Column:
    return F.lit(0).cast("decimal(18,2)")


def _numbered(rows: F.Column) -> list[F.Column]:
    """``position`` (1-based) and the fields of each non-null struct in ``rows``."""
    return [F.posexplode(F.array_compact(rows)).alias("_pos", "_row")]


def _explode_numbered(df: DataFrame, rows: F.Column, fields: list[str]) -> DataFrame:
    ex = df.select("merchant_id", *_numbered(rows))
    return ex.select(
        "merchant_id", (F.col("_pos") + 1).cast("int").alias("position"), *[F.col(f"_row.{f}").alias(f) for f in fields]
    )


@dataclass
class Figures:
    """Merchant-grain inputs of the rules; any may be supplied precomputed."""

    health: DataFrame | None = None
    txn_health: DataFrame | None = None
    pricing: DataFrame | None = None
    benchmark: DataFrame | None = None
    repeat: DataFrame | None = None
    monitor: DataFrame | None = None


def shared_figures(t: PaymentTables) -> Figures:
    """All merchant-grain figures from one aggregation of the authorizations.

    The merchant totals are computed once and shared (persisted); health,
    transaction health, pricing, benchmark and fraud monitor are then cheap
    merchant-grain projections of them, instead of one pass over the
    authorizations each.
    """
    totals = share(base.merchant_totals(base.auth_facts(t)))
    return Figures(
        health=health.health_scores(t, totals=totals),
        txn_health=health.transaction_health(t, totals=totals),
        pricing=health.pricing_signal(t, totals=totals),
        benchmark=industry.industry_benchmark(t, totals=totals),
        monitor=fraud.fraud_monitor(t, totals=totals),
    )


def recommendations(t: PaymentTables, thresholds: Thresholds = DEFAULT, figures: Figures | None = None) -> DataFrame:
    """One to three recommendations per merchant, in rule order.

    (1) Revenue Booster/High when 0 < ticket < industry ticket, impact the
    gap in cents; (2) Retention/High when repeat rate < 30; (3) Payment
    UX/Medium when approval rate < 85; (4) Revenue Booster/Medium when none
    fired.  Missing figures read as 0.
    """
    f = figures or shared_figures(t)
    pricing = f.pricing if f.pricing is not None else health.pricing_signal(t)
    bench = f.benchmark if f.benchmark is not None else industry.industry_benchmark(t)
    repeat = f.repeat if f.repeat is not None else customers.repeat_analysis(t)
    txn = f.txn_health if f.txn_health is not None else health.transaction_health(t)
    m = (
        t.merchants.select("merchant_id")
        .join(pricing.select("merchant_id", "avg_ticket"), "merchant_id", "left")
        .join(bench.select("merchant_id", "industry_ticket"), "merchant_id", "left")
        .join(repeat.select("merchant_id", "repeat_rate"), "merchant_id", "left")
        .join(txn.select("merchant_id", "approval_rate"), "merchant_id", "left")
    )
    tk = F.coalesce(F.col("avg_ticket"), _zero_money())
    ind = F.coalesce(F.col("industry_ticket"), _zero_money())
    rep = F.coalesce(F.col("repeat_rate"), _zero_rate())
    appr = F.coalesce(F.col("approval_rate"), _zero_rate())
    c1 = (tk > 0) & (tk < ind)
    c2 = rep < thresholds.repeat
    c3 = appr < thresholds.approval

    def rec(kind: str, priority: str, impact: F.Column, text: F.Column) -> F.Column:
        return F.struct(
            F.lit(kind).alias("type"), F.lit(priority).alias("priority"), impact.cast("long").alias("impact"), text.alias("text")
        )

    rows = F.array(
        F.when(
            c1,
            rec(
                "Revenue Booster", "High", (ind - tk) * 100,
                F.concat(F.lit("Average ticket "), two_places(tk), F.lit(" is "), two_places(ind - tk),
                         F.lit(" below the industry average of "), two_places(ind),
                         F.lit("; bundle offers to close the gap.")),
            ),
        ),
        F.when(
            c2,
            rec("Retention", "High", F.lit(120),
                F.concat(F.lit("Repeat customer rate is "), two_places(rep),
                         F.lit("%; a loyalty programme can turn one-time buyers into regulars."))),
        ),
        F.when(
            c3,
            rec("Payment UX", "Medium", F.lit(80),
                F.concat(F.lit("Approval rate is "), two_places(appr),
                         F.lit("%; add payment retries and accept more card types."))),
        ),
        F.when(
            ~(c1 | c2 | c3),
            rec("Revenue Booster", "Medium", F.lit(60),
                F.lit("Metrics look healthy; run seasonal promotions around peak hours.")),
        ),
    )
    return _explode_numbered(m, rows, ["type", "priority", "impact", "text"])


def merchant_alerts(t: PaymentTables, thresholds: Thresholds = DEFAULT, figures: Figures | None = None) -> DataFrame:
    """Fraud-spike (critical) and decline-surge (warning) alerts, or one all-normal (info) row."""
    f = figures or shared_figures(t)
    hs = f.health if f.health is not None else health.health_scores(t)
    txn = f.txn_health if f.txn_health is not None else health.transaction_health(t)
    m = (
        t.merchants.select("merchant_id")
        .join(hs.select("merchant_id", "fraud_rate"), "merchant_id", "left")
        .join(txn.select("merchant_id", "decline_rate"), "merchant_id", "left")
    )
    fr = F.coalesce(F.col("fraud_rate"), _zero_rate())
    dr = F.coalesce(F.col("decline_rate"), _zero_rate())
    c1 = fr > thresholds.fraud
    c2 = dr > thresholds.decline

    def alert(title: str, kind: str, message: F.Column) -> F.Column:
        return F.struct(F.lit(title).alias("title"), message.alias("message"), F.lit(kind).alias("type"))

    rows = F.array(
        F.when(c1, alert("Fraud Spike Detected", "critical",
                         F.concat(F.lit("Fraud rate is "), two_places(fr), F.lit("%, above the "),
                                  F.lit(str(thresholds.fraud)), F.lit("% threshold; review flagged transactions.")))),
        F.when(c2, alert("Decline Rate Surge", "warning",
                         F.concat(F.lit("Decline rate is "), two_places(dr), F.lit("%, above the "),
                                  F.lit(str(thresholds.decline)), F.lit("% threshold.")))),
        F.when(~(c1 | c2), alert("Systems Normal", "info", F.lit("All metrics are within their thresholds."))),
    )
    return _explode_numbered(m, rows, ["title", "message", "type"])


def high_risk_types(monitor: DataFrame, above: float = 80, k: int = 3) -> DataFrame:
    """Per merchant, up to ``k`` typed fraud groups with unrounded mean risk above ``above``,
    highest risk first, then type; numbered ``rank`` from 1."""
    w = Window.partitionBy("merchant_id").orderBy(F.col("avg_risk_score").desc(), F.col("fraud_type").asc())
    return (
        monitor.where(~is_blank(F.col("fraud_type")) & (F.col("avg_risk_score") > above))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
    )


def notifications(t: PaymentTables, thresholds: Thresholds = DEFAULT, figures: Figures | None = None) -> DataFrame:
    """Each merchant's alerts (``alert-0``...) followed by up to three high-risk fraud types (``fraud-0``...)."""
    f = figures or shared_figures(t)
    alerts = merchant_alerts(t, thresholds, f)
    monitor = f.monitor if f.monitor is not None else fraud.fraud_monitor(t)
    return notifications_from(alerts, monitor)


def notifications_from(alerts: DataFrame, monitor: DataFrame) -> DataFrame:
    """Notification rows from alert rows and fraud-monitor rows (see :func:`notifications`)."""
    a = alerts.select(
        "merchant_id",
        F.col("position").alias("_order"),
        F.concat(F.lit("alert-"), (F.col("position") - 1).cast("string")).alias("id"),
        "title",
        "message",
        "type",
    )
    hr = high_risk_types(monitor)
    n_alerts = alerts.groupBy("merchant_id").agg(F.max("position").alias("_n"))
    fr = hr.join(n_alerts, "merchant_id", "left").select(
        "merchant_id",
        (F.coalesce(F.col("_n"), F.lit(0)) + F.col("rank")).alias("_order"),
        F.concat(F.lit("fraud-"), (F.col("rank") - 1).cast("string")).alias("id"),
        F.concat(F.lit("High-Risk: "), F.regexp_replace("fraud_type", "_", " ")).alias("title"),
        F.concat(
            F.col("fraud_txns").cast("string"), F.lit(" fraud cases with an average risk score of "),
            whole_text(F.col("avg_risk_score")), F.lit("."),
        ).alias("message"),
        F.lit("critical").alias("type"),
    )
    return a.unionByName(fr).select(
        "merchant_id", F.col("_order").cast("int").alias("position"), "id", "title", "message", "type"
    )


def risk_summary(t: PaymentTables, thresholds: Thresholds = DEFAULT, figures: Figures | None = None) -> DataFrame:
    """Risk band, non-approval rate, typed fraud totals and critical alert count per merchant."""
    f = figures or shared_figures(t)
    hs = f.health if f.health is not None else health.health_scores(t)
    monitor = f.monitor if f.monitor is not None else fraud.fraud_monitor(t)
    alerts = merchant_alerts(t, thresholds, Figures(health=hs, txn_health=f.txn_health))
    typed = (
        monitor.where(~is_blank(F.col("fraud_type")))
        .groupBy("merchant_id")
        .agg(F.sum("fraud_txns").alias("cases"), F.count("*").alias("types"))
    )
    crit = alerts.groupBy("merchant_id").agg(F.count_if(F.col("type") == "critical").alias("critical_alerts"))
    m = (
        hs.select("merchant_id", "fraud_rate", "approval_rate")
        .join(typed, "merchant_id", "left")
        .join(crit, "merchant_id", "left")
    )
    fr = F.col("fraud_rate")
    return m.select(
        "merchant_id",
        F.when(fr > thresholds.fraud, F.lit("High")).when(fr > 1, F.lit("Medium")).otherwise(F.lit("Low")).alias("risk_level"),
        (F.lit(100).cast("decimal(10,2)") - F.col("approval_rate")).cast("decimal(10,2)").alias("non_approval_rate"),
        F.coalesce(F.col("cases"), F.lit(0)).cast("long").alias("total_fraud_cases"),
        F.coalesce(F.col("types"), F.lit(0)).cast("long").alias("fraud_types"),
        F.coalesce(F.col("critical_alerts"), F.lit(0)).cast("long").alias("critical_alerts"),
    )


def health_status_distribution(t: PaymentTables, thresholds: Thresholds = DEFAULT) -> DataFrame:
    """Number of merchants per health band and per risk band; every band has a row."""
    f = shared_figures(t)
    hs = f.health
    risk = risk_summary(t, thresholds, f)
    bands = {"status": ("Good", "Fair", "Poor"), "risk": ("High", "Medium", "Low")}
    s = hs.agg(*[F.count_if(F.col("status") == b).alias(f"status_{b}") for b in bands["status"]])
    r = risk.agg(*[F.count_if(F.col("risk_level") == b).alias(f"risk_{b}") for b in bands["risk"]])
    both = s.withColumn("_one", F.lit(1)).join(r.withColumn("_one", F.lit(1)), "_one")
    rows = F.array(
        *[
            F.struct(F.lit(kind).alias("band_kind"), F.lit(b).alias("band"), F.col(f"{kind}_{b}").alias("merchants"))
            for kind, names in bands.items()
            for b in names
        ]
    )
    return both.select(F.inline(rows))


def attention_list(t: PaymentTables, thresholds: Thresholds = DEFAULT) -> DataFrame:
    """Merchants with a critical or warning alert, with name, health and which alerts fired."""
    f = shared_figures(t)
    hs = f.health
    alerts = merchant_alerts(t, thresholds, f)
    flags = (
        alerts.groupBy("merchant_id")
        .agg(
            F.max(F.col("type") == "critical").alias("fraud_spike"),
            F.max(F.col("type") == "warning").alias("decline_surge"),
        )
        .where(F.col("fraud_spike") | F.col("decline_surge"))
    )
    return (
        flags.join(t.merchants.select("merchant_id", "merchant_name"), "merchant_id")
        .join(hs.select("merchant_id", "health_score", "status"), "merchant_id")
        .select("merchant_id", "merchant_name", "health_score", "status", "fraud_spike", "decline_surge")
    )


def threshold_preview(t: PaymentTables, saved: Thresholds, new: Thresholds) -> DataFrame:
    """Alerts and recommendations that each merchant gains or loses when ``new`` thresholds replace the ``saved`` ones.

    Both sets of rules are applied to the same figures, which are computed once.
    """
    figures = replace(shared_figures(t), repeat=share(customers.repeat_analysis(t)))

    def entries(thresholds: Thresholds, side: str) -> DataFrame:
        alerts = merchant_alerts(t, thresholds, figures)
        advice = recommendations(t, thresholds, figures)
        return alerts.select(
            "merchant_id", F.lit("alert").alias("kind"), F.col("title").alias("entry"), F.col("type").alias("level"), F.lit(side).alias("side")
        ).unionByName(
            advice.select(
                "merchant_id",
                F.lit("recommendation").alias("kind"),
                F.col("type").alias("entry"),
                F.col("priority").alias("level"),
                F.lit(side).alias("side"),
            )
        )

    both = entries(saved, "removed").unionByName(entries(new, "added"))
    sides = both.groupBy("merchant_id", "kind", "entry", "level").agg(F.min("side").alias("change"), F.max("side").alias("_other"))
    return sides.where(F.col("change") == F.col("_other")).drop("_other")
