"""Answers to merchants' questions with a figure from their own data.

Each intent names one figure of the asking merchant. The figures of the merchants
that asked form one table of (merchant, intent), which the questions join once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions import exact
from cardlens.functions.lineage import as_table, share
from cardlens.functions.text import two_places
from cardlens.operators import activity, base, customers, health, industry
from cardlens.sources.tables import PaymentTables

# What is said before and after the figure; {label} stands for the figure's name.
SENTENCES = {
    "fraud": ("Fraud was reported on ", "% of your transactions."),
    "retention": ("", "% of your customers came back."),
    "category": ("Your top category, {label}, brought in ", "."),
    "benchmark": ("Your average ticket differs from your industry's by ", "."),
    "segments": ("", "% of your customers are high spenders."),
    "revenue": ("Compared with a weekday, an average weekend day's revenue differs by ", "%."),
    "general": ("", "% of your transactions were declined."),
}
NO_DATA = "There is no data yet to answer this question."


def weekend_lift(t: PaymentTables) -> DataFrame:
    """``merchant_id, lift``: percent by which a weekend day's volume exceeds a weekday's.

    The week's two weekend days and five weekdays are averaged over all data;
    null unless weekdays have a positive volume.
    """
    ua = base.authorizations(t, ["merchant_id", "amount", "transaction_time"])
    timed = ua.where(F.col("merchant_id").isNotNull() & F.col("transaction_time").isNotNull())
    on_weekend = F.weekday("transaction_time") >= 5
    sums = timed.groupBy("merchant_id").agg(
        *[F.coalesce(F.sum(F.when(c, F.col("amount"))), F.lit(0)).alias(n) for n, c in (("ends", on_weekend), ("days", ~on_weekend))]
    )
    ends, days = exact.cents(F.col("ends")), exact.cents(F.col("days"))
    # (ends / 2 - days / 5) / (days / 5) as one fraction.
    lift = exact.round_div((ends * 5 - days * 2) * 10000, days * 2)
    return sums.select("merchant_id", exact.from_hundredths(lift, 28).alias("lift"))


def merchant_figures(t: PaymentTables, asking: DataFrame) -> DataFrame:
    """``merchant_id, intent, label, figure``: what each merchant in ``asking`` is told for each intent.

    Only their authorizations are stored and read again; the industry's mean
    tickets take one pass over all.
    """
    market = industry.industry_sums(t)
    t = t.replace(auths=t.auths.join(asking, "merchant_id", "left_semi"))
    if not t.auths_unique:
        t = t.replace(auths=as_table(base.authorizations(t), "unique_auths"), auths_unique=True)
    totals = share(base.merchant_totals(base.auth_facts(t)))
    cards = share(customers.customer_totals(t))
    segments = customers.segment_shares(t, customers.customer_segments(t, cards=cards))
    sources = {
        "fraud": (health.health_scores(t, totals=totals), "fraud_rate"),
        "retention": (customers.repeat_analysis(t, cards=cards), "repeat_rate"),
        "category": (industry.top_categories(t, 1), "revenue"),
        "benchmark": (industry.industry_benchmark(t, market, totals), "performance_gap"),
        "segments": (segments.where(F.col("segment") == "High Spenders"), "share_pct"),
        "revenue": (weekend_lift(t), "lift"),
        "general": (health.transaction_health(t, totals=totals), "decline_rate"),
    }
    parts = [
        df.select(
            "merchant_id",
            F.lit(intent).alias("intent"),
            (F.col("name") if intent == "category" else F.lit(None).cast("string")).alias("label"),
            F.col(figure).cast("decimal(28,2)").alias("figure"),
        )
        for intent, (df, figure) in sources.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _sentence() -> Column:
    said = F.lit(None).cast("string")
    for intent, (before, after) in SENTENCES.items():
        opening = F.replace(F.lit(before), F.lit("{label}"), F.coalesce("label", F.lit("")))
        said = F.when(F.col("intent") == intent, F.concat(opening, two_places(F.col("figure")), F.lit(after))).otherwise(said)
    return F.coalesce(said, F.lit(NO_DATA))


def question_answers(t: PaymentTables) -> DataFrame:
    """Intent, figure and a sentence for every non-blank question; without data the sentence says so."""
    asked = activity.question_intents(t)
    asking = asked.select("merchant_id").dropna().distinct()
    return asked.join(merchant_figures(t, asking), ["merchant_id", "intent"], "left").select(
        "question_id", "merchant_id", "intent", "label", "figure", _sentence().alias("answer")
    )
