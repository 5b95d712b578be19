"""Where each merchant stands among those of its industry code."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions import exact
from cardlens.functions.lineage import share
from cardlens.functions.order_stats import running_totals
from cardlens.operators import base, customers, health
from cardlens.sources.tables import PaymentTables


def merchant_measures(t: PaymentTables) -> DataFrame:
    """``merchant_id, measure, mcc, value``: the compared figures of merchants with a code and authorizations."""
    totals = share(base.merchant_totals(base.auth_facts(t)))
    sources = {
        "ticket": (health.pricing_signal(t, totals=totals), F.col("avg_ticket")),
        "volume": (totals, F.coalesce(F.col("amount_sum"), F.lit(0))),
        "approval_rate": (totals, exact.rate(F.col("approved"), F.col("n"))),
        "fraud_rate": (totals, exact.rate(F.col("flagged"), F.col("n"))),
        "repeat_rate": (customers.repeat_analysis(t), F.col("repeat_rate")),
    }
    parts = [
        df.select("merchant_id", F.lit(measure).alias("measure"), value.cast("decimal(28,2)").alias("value"))
        for measure, (df, value) in sources.items()
    ]
    coded = t.merchants.where(F.col("mcc").isNotNull()).select("merchant_id", "mcc")
    return reduce(DataFrame.unionByName, parts).where(F.col("value").isNotNull()).join(coded, "merchant_id")


def industry_ranking(t: PaymentTables) -> DataFrame:
    """Rank of every merchant among its industry code by ticket, volume, approval, fraud and repeat customers.

    Higher is better, except for fraud. Equal values share a rank.
    ``ahead_of_pct`` is the share of the other merchants with a worse value.
    Merchants with equal values are counted into one row before these are put
    in order, so ranking a large industry does not sort all its merchants.
    """
    measures = share(merchant_measures(t))
    group = ["measure", "mcc"]
    values = measures.groupBy(*group, "value").agg(F.count("*").alias("equal"))
    best_first = F.when(F.col("measure") == "fraud_rate", F.col("value")).otherwise(-F.col("value"))
    placed = running_totals(values, group, [best_first], F.col("equal"), "upto")
    peers = measures.groupBy(*group).agg(F.count("*").alias("peers"))
    ranks = placed.join(peers, group)
    return measures.join(ranks, [*group, "value"]).select(
        "merchant_id",
        "measure",
        "mcc",
        "value",
        (F.col("upto") - F.col("equal") + 1).alias("rank"),
        "peers",
        exact.rate(F.col("peers") - F.col("upto"), F.col("peers") - 1, when_empty=None).alias("ahead_of_pct"),
    )
