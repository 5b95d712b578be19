"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
payment tables (one ``<table>.parquet`` per table) and returns the result
DataFrame with the job's standard parameters.  Nothing runs until the caller
triggers an action (``collect``, ``write``...).
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators import activity, alert_history as alert_runs, answers, base, campaigns, customers, filters, forecast, fraud, fraud_model
from cardlens.operators import health, industry, lookups, ranking, rules, search, settlements, trends, velocity
from cardlens.functions.lineage import full_path, work_folder
from cardlens.plans import daily, dashboard, reports
from cardlens.streaming import alerts as alert_stream, retention
from cardlens.sources import ingest
from cardlens.sources.tables import PaymentTables, load_tables

DEFAULT_AS_OF = dt.date(2025, 12, 31)


# Session setting declaring that the tables folder holds ingest output, whose
# authorizations are already one row per auth_id.
DEDUPLICATED_CONF = "cardlens.tables.deduplicated"


def tables(spark: SparkSession, tables_dir: str) -> PaymentTables:
    """The payment tables in ``tables_dir``, loaded lazily."""
    clean = spark.conf.get(DEDUPLICATED_CONF, "false").lower() == "true"
    return load_tables(spark, tables_dir, deduplicated=clean)


# Health and performance


def health_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health score, approval and fraud rates and band of every merchant."""
    return health.health_scores(tables(spark, tables_dir))


def health_scores_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health scores weighting each authorization row by its fraud events."""
    return health.health_scores(tables(spark, tables_dir), compat=True)


def transaction_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval and decline rates of every merchant with authorizations."""
    return health.transaction_health(tables(spark, tables_dir))


def pricing_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ticket and sample standard deviation of amounts per merchant."""
    return health.pricing_signal(tables(spark, tables_dir))


def merchant_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored merchant profile with lifetime count, volume and approval rate."""
    return health.merchant_performance(tables(spark, tables_dir))


def merchant_performance_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant performance over raw rows with case-sensitive approval."""
    return health.merchant_performance(tables(spark, tables_dir), compat=True)


def platform_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One platform-wide summary of merchants, volume and rates."""
    return health.platform_health(tables(spark, tables_dir))


def monthly_health_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health score of every active merchant per calendar month."""
    return health.monthly_health_scores(tables(spark, tables_dir))


def health_by_period(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, days: str | None = None) -> DataFrame:
    """Health scores of every merchant for each period preset ending on a date;
    ``days`` may name a folder of ``daily_sums``, read instead of the authorizations."""
    stored = daily.stored_days(spark, days) if days else None
    return health.health_by_period(tables(spark, tables_dir), as_of, stored)


def transaction_health_by_period(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, days: str | None = None
) -> DataFrame:
    """Approval and decline rates per merchant for each period preset; ``days`` as in ``health_by_period``."""
    stored = daily.stored_days(spark, days) if days else None
    return health.transaction_health_by_period(tables(spark, tables_dir), as_of, stored)


def daily_sums(spark: SparkSession, tables_dir: str, days: str | None = None) -> DataFrame:
    """Counts, volume and approximate customers per merchant and day, stored in the
    folder ``days`` (by default one per input under the checkpoint folder)."""
    target = days or output_folder(spark, "daily_sums", tables_dir)
    stored = daily.store_days(tables(spark, tables_dir), target)
    customers_seen = F.coalesce(F.hll_sketch_estimate("cards"), F.lit(0)).alias("customers")
    return stored.select("merchant_id", "day", "n", "approved", "declined", "flagged", "volume", customers_seen)


def activity_by_period(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, days: str | None = None) -> DataFrame:
    """Authorizations, volume, approval rate and approximate customers per merchant and
    period preset; ``days`` as in ``health_by_period``."""
    stored = daily.stored_days(spark, days) if days else daily.daily_sums(tables(spark, tables_dir))
    return daily.activity_by_period(stored, as_of)


# Activity


def peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authorization count and volume per merchant and hour of day."""
    return activity.peak_hours(tables(spark, tables_dir))


def busiest_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each merchant's three busiest hours."""
    return activity.busiest_hours(tables(spark, tables_dir))


def merchant_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All merchants numbered by name."""
    return activity.merchant_directory(tables(spark, tables_dir))


def question_intents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intent of every non-blank merchant question."""
    return activity.question_intents(tables(spark, tables_dir))


# Customers


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-time, regular and high-spending customers per merchant (cutoff per merchant)."""
    return customers.customer_segments(tables(spark, tables_dir))


def customer_segments_platform_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer segments with one platform-wide spend cutoff."""
    return customers.customer_segments(tables(spark, tables_dir), cutoff="platform")


def approx_customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer segments with a sketch-based platform cutoff."""
    return customers.customer_segments(tables(spark, tables_dir), cutoff="approximate")


def customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer counts, spend, segment and high-spender flag."""
    return customers.customer_profiles(tables(spark, tables_dir))


def repeat_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat and new customer rates and distinct cards per merchant."""
    return customers.repeat_analysis(tables(spark, tables_dir))


def approx_repeat_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat analysis with an approximate distinct-card count."""
    return customers.repeat_analysis(tables(spark, tables_dir), approximate=True)


def segment_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three labelled segment rows per merchant with whole-percent shares."""
    return customers.segment_shares(tables(spark, tables_dir))


def retention_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention label of every merchant from its repeat rate."""
    return customers.retention_status(tables(spark, tables_dir))


def weekly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated and observed active customers per weekday."""
    return customers.weekly_activity(tables(spark, tables_dir))


def approx_weekly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly activity with approximate distinct active cards."""
    return customers.weekly_activity(tables(spark, tables_dir), approximate=True)


# Fraud


def fraud_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud counts, rates and mean risk per merchant and fraud type."""
    return fraud.fraud_monitor(tables(spark, tables_dir))


def fraud_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable typed fraud breakdown per merchant with a severity flag."""
    return fraud.fraud_breakdown(tables(spark, tables_dir))


def platform_fraud_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud cases and mean risk per type over all merchants."""
    return fraud.platform_fraud_breakdown(tables(spark, tables_dir))


def fraud_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each merchant's five latest fraud events scoring above 70."""
    return fraud.fraud_alerts(tables(spark, tables_dir))


def unmatched_fraud_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud events naming an authorization that never arrived."""
    return fraud.unmatched_fraud_events(tables(spark, tables_dir))


# Filters


def merchant_authorizations(spark: SparkSession, tables_dir: str, ids: Iterable[int] | None = None) -> DataFrame:
    """Unique authorizations of the chosen merchants (all when ``ids`` is None)."""
    t = tables(spark, tables_dir)
    return filters.for_merchants(base.authorizations(t), ids)


def authorizations_between_dates(
    spark: SparkSession, tables_dir: str, start: dt.date | None = dt.date(2025, 6, 1), end: dt.date | None = dt.date(2025, 6, 30)
) -> DataFrame:
    """Unique authorizations inside an inclusive date range (ends may be None)."""
    t = tables(spark, tables_dir)
    return base.authorizations(t.replace(auths=filters.between_dates(t.auths, start, end)))


def authorizations_in_period(
    spark: SparkSession, tables_dir: str, preset: str = "30d", as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Unique authorizations inside a period preset ending on ``as_of``."""
    t = tables(spark, tables_dir)
    return base.authorizations(t.replace(auths=filters.in_period(t.auths, preset, as_of)))


# Industry and categories


def industry_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant mean ticket against its industry code's mean."""
    return industry.industry_benchmark(tables(spark, tables_dir))


def industry_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ticket and count of every industry code."""
    return industry.industry_tickets(tables(spark, tables_dir))


def category_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each merchant's top eight sales categories by revenue."""
    return industry.category_insights(tables(spark, tables_dir))


def category_insights_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top eight categories by revenue over all merchants."""
    return industry.category_insights_platform(tables(spark, tables_dir))


def category_insights_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-merchant top categories multiplied by merchants sharing code and description."""
    return industry.category_insights_compat(tables(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each merchant's first six categories with display names."""
    return industry.top_categories(tables(spark, tables_dir))


def revenue_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each merchant's first five named categories."""
    return industry.revenue_top_categories(tables(spark, tables_dir))


def pricing_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price advice per merchant from its ticket gap to the industry."""
    return industry.pricing_advice(tables(spark, tables_dir))


# Settlements and feed quality


def settlement_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen settlement (or an error) for every authorization."""
    return settlements.settlement_status(tables(spark, tables_dir))


def merchant_settlement_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled amounts and fees per merchant, currency and status."""
    return settlements.merchant_settlement_totals(tables(spark, tables_dir))


def settlement_lag(spark: SparkSession, tables_dir: str, late_after: int = 3) -> DataFrame:
    """Days from sale to settlement per merchant and currency."""
    return settlements.settlement_lag(tables(spark, tables_dir), late_after)


def settlement_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every discrepancy between authorizations and their settlements."""
    return settlements.settlement_reconciliation(tables(spark, tables_dir))


def orphan_settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settlements naming no known authorization, with copy counts."""
    return settlements.orphan_settlements(tables(spark, tables_dir))


def duplicate_authorizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authorization ids delivered more than once."""
    return settlements.duplicate_authorizations(tables(spark, tables_dir))


# Rules


def recommendations(spark: SparkSession, tables_dir: str, repeat: float = 30, approval: float = 85) -> DataFrame:
    """One to three rule-based recommendations per merchant, below the given percent of repeat customers and approvals."""
    return rules.recommendations(tables(spark, tables_dir), rules.Thresholds(repeat=repeat, approval=approval))


def merchant_alerts(spark: SparkSession, tables_dir: str, fraud: float = 3, decline: float = 15) -> DataFrame:
    """Fraud-spike and decline-surge alerts per merchant, or all-normal; alerts above the given percent."""
    return rules.merchant_alerts(tables(spark, tables_dir), rules.Thresholds(fraud=fraud, decline=decline))


def notifications(spark: SparkSession, tables_dir: str, fraud: float = 3, decline: float = 15) -> DataFrame:
    """Alerts followed by up to three high-risk fraud types per merchant; alerts above the given percent."""
    return rules.notifications(tables(spark, tables_dir), rules.Thresholds(fraud=fraud, decline=decline))


def risk_summary(spark: SparkSession, tables_dir: str, fraud: float = 3, decline: float = 15) -> DataFrame:
    """Risk band, non-approval rate and fraud totals per merchant; alerts above the given percent."""
    return rules.risk_summary(tables(spark, tables_dir), rules.Thresholds(fraud=fraud, decline=decline))


def health_status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants per health band and per risk band."""
    return rules.health_status_distribution(tables(spark, tables_dir))


def attention_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants with a critical or warning alert."""
    return rules.attention_list(tables(spark, tables_dir))


# Search, with the search texts a dashboard user would type.


def search_recommendations(spark: SparkSession, tables_dir: str, text: str = "HIGH") -> DataFrame:
    """Recommendations whose type or priority contains a text."""
    return search.search_recommendations(tables(spark, tables_dir), text)


def search_alerts(spark: SparkSession, tables_dir: str, text: str = "rate") -> DataFrame:
    """Alerts whose title or type contains a text."""
    return search.search_alerts(tables(spark, tables_dir), text)


def search_fraud_breakdown(spark: SparkSession, tables_dir: str, text: str = "card") -> DataFrame:
    """Fraud breakdown rows whose type or label contains a text."""
    return search.search_fraud_breakdown(tables(spark, tables_dir), text)


def search_category_insights(spark: SparkSession, tables_dir: str, text: str = "Station") -> DataFrame:
    """Top categories whose name or code contains a text."""
    return search.search_category_insights(tables(spark, tables_dir), text)


def search_segment_shares(spark: SparkSession, tables_dir: str, text: str = "spend") -> DataFrame:
    """Segment rows whose label contains a text."""
    return search.search_segment_shares(tables(spark, tables_dir), text)


# Trends


def merchant_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authorizations, approved volume and declines per merchant and day."""
    return trends.merchant_daily_volume(tables(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each month's new customers are active in later months."""
    return trends.cohort_retention(tables(spark, tables_dir))


def period_over_period(
    spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2025, 12, 1), end: dt.date = dt.date(2025, 12, 31)
) -> DataFrame:
    """Volume and rates of every merchant against the period before."""
    return trends.period_over_period(tables(spark, tables_dir), start, end)


# Dashboards


def output_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Default output folder of a job that writes files: stable per job and input,
    under the configured checkpoint folder."""
    return os.path.join(work_folder(spark, job, full_path(spark, tables_dir)), "output")


def merchant_dashboards(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every merchant's dashboard, written as one JSON document per merchant to
    ``out`` (by default a folder per input under the checkpoint folder), replacing
    an earlier run; returns the documents as written."""
    df = dashboard.merchant_dashboards(tables(spark, tables_dir))
    target = out or output_folder(spark, "merchant_dashboards", tables_dir)
    dashboard.export_json(df, target)
    return spark.read.schema(df.schema).json(target)


def merchant_dashboards_in_period(
    spark: SparkSession, tables_dir: str, preset: str = "30d", as_of: dt.date = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Dashboards from the authorizations of one period preset, written as JSON
    documents like :func:`merchant_dashboards`; returns the documents as written."""
    df = dashboard.merchant_dashboards_in_period(tables(spark, tables_dir), preset, as_of)
    target = out or output_folder(spark, f"merchant_dashboards_{preset}_{as_of}".replace(" ", "_"), tables_dir)
    dashboard.export_json(df, target)
    return spark.read.schema(df.schema).json(target)


def merchant_dashboards_custom(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date | None = dt.date(2025, 7, 1),
    end: dt.date | None = dt.date(2025, 9, 30),
    fraud: float = 5,
    decline: float = 10,
    repeat: float = 50,
    out: str | None = None,
) -> DataFrame:
    """Dashboards from the authorizations between two dates, either of them open, with
    alerts and recommendations under the given percent thresholds; written as JSON
    documents like :func:`merchant_dashboards`."""
    thresholds = rules.Thresholds(fraud=fraud, decline=decline, repeat=repeat)
    df = dashboard.merchant_dashboards_between(tables(spark, tables_dir), start, end, thresholds)
    target = out or output_folder(spark, f"merchant_dashboards_{start}_{end}_{fraud}_{decline}_{repeat}", tables_dir)
    dashboard.export_json(df, target)
    return spark.read.schema(df.schema).json(target)


def selected_merchant_dashboards(spark: SparkSession, tables_dir: str, ids: Iterable[int] | None = None) -> DataFrame:
    """Dashboards of the listed merchants; by default the first and last merchant
    by id, plus an unknown id and a repeated id, which select nothing extra."""
    t = tables(spark, tables_dir)
    if ids is None:
        picks = t.merchants.agg(F.min("merchant_id").alias("a"), F.max("merchant_id").alias("b"))
        chosen = picks.select(F.explode(F.array("a", "b", "a", F.lit(-1).cast("long"))).alias("merchant_id"))
        return dashboard.merchant_dashboards(t, chosen)
    return dashboard.merchant_dashboards(t, ids)


# Assistant lookups


def question_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An answer to every merchant question, with a figure from the merchant's own data."""
    return answers.question_answers(tables(spark, tables_dir))


def agent_lookup_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON answer per stored assistant lookup request."""
    return lookups.agent_lookup_answers(tables(spark, tables_dir))


# Ingest


def ingest_payment_tables(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Writes clean and quarantine tables to ``out`` (by default a folder per input
    under the checkpoint folder) and returns the per-table counts."""
    return ingest.ingest_payment_tables(spark, tables_dir, out or output_folder(spark, "ingest_payment_tables", tables_dir))


# Streams


def notifications_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications kept current by the alert stream over the tables' files."""
    return alert_stream.stream_job(spark, tables_dir, "notifications")


def merchant_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant alerts kept current by the alert stream over the tables' files."""
    return alert_stream.stream_job(spark, tables_dir, "merchant_alerts")


def fraud_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest high-risk fraud alerts kept current by the alert stream over the tables' files."""
    return alert_stream.stream_job(spark, tables_dir, "fraud_alerts")


# Fraud scoring


def fraud_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud probability of every authorization from a model fitted on sales before July 2025."""
    return fraud_model.fraud_risk_scores(tables(spark, tables_dir))


def card_velocity_flags(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    """Masked cards tried unusually often at one merchant within an hour."""
    return velocity.card_velocity_flags(tables(spark, tables_dir), min_count)


# Campaigns, rankings and planning


def win_back_customers(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, absent_days: int = 30) -> DataFrame:
    """Each merchant's customers who stayed away for a while, biggest spenders first."""
    return campaigns.win_back_customers(tables(spark, tables_dir), as_of, absent_days)


def lost_sales(spark: SparkSession, tables_dir: str, retry_minutes: int = 60) -> DataFrame:
    """Sales lost to declined cards and those saved by a retry, per merchant and card range."""
    return campaigns.lost_sales(tables(spark, tables_dir), retry_minutes)


def industry_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every merchant within its industry code by five measures."""
    return ranking.industry_ranking(tables(spark, tables_dir))


def alert_history(spark: SparkSession, tables_dir: str, fraud: float = 3, decline: float = 15) -> DataFrame:
    """When each merchant's fraud and decline alerts were on; alerts above the given percent."""
    return alert_runs.alert_history(tables(spark, tables_dir), rules.Thresholds(fraud=fraud, decline=decline))


def threshold_preview(
    spark: SparkSession,
    tables_dir: str,
    fraud: float = 5,
    decline: float = 10,
    repeat: float = 50,
    saved_fraud: float = 3,
    saved_decline: float = 15,
    saved_repeat: float = 30,
) -> DataFrame:
    """Alerts and recommendations each merchant would gain or lose under new percent thresholds."""
    saved = rules.Thresholds(fraud=saved_fraud, decline=saved_decline, repeat=saved_repeat)
    return rules.threshold_preview(tables(spark, tables_dir), saved, rules.Thresholds(fraud=fraud, decline=decline, repeat=repeat))


def sales_forecast(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2025, 12, 1), days: int = 31) -> DataFrame:
    """Expected authorizations and volume of every merchant for each coming day."""
    return forecast.sales_forecast(tables(spark, tables_dir), start, days)


def monthly_merchant_reports(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Monthly business reports, written to ``out`` (by default a folder per input under
    the checkpoint folder) with one folder per month; returns the reports as written."""
    df = reports.monthly_merchant_reports(tables(spark, tables_dir))
    target = out or output_folder(spark, "monthly_merchant_reports", tables_dir)
    reports.write_by_month(df, target)
    return spark.read.schema(df.schema).json(target).select(*df.columns)


def stream_state_compaction(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Age of the authorization ids that the alert streams remember, and the cost of forgetting them."""
    return retention.stream_state_compaction(tables(spark, tables_dir), as_of)
