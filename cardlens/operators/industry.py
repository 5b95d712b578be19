"""Industry comparisons and category insights.

An industry is a merchant category code (MCC).  Code-grain tables are tiny
(four-digit codes), so they are aggregated before any join and the joins
against them are left to adaptive execution, which broadcasts them once their
measured size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions import exact
from cardlens.functions.text import is_blank, two_places
from cardlens.operators import base
from cardlens.operators.health import pricing_signal
from cardlens.sources.tables import PaymentTables


def industry_sums(t: PaymentTables) -> DataFrame:
    """``mcc, txn_count, amount_sum, amount_n`` over unique authorizations with a code."""
    ua = base.authorizations(t, ["mcc", "amount"])
    return base.code_totals(ua.where(F.col("mcc").isNotNull()), ["mcc"])


def industry_tickets(t: PaymentTables) -> DataFrame:
    """Mean ticket and authorization count of every industry code."""
    return industry_sums(t).select(
        "mcc",
        "txn_count",
        F.col("amount_n").alias("amounts_counted"),
        exact.mean_money(F.col("amount_sum"), F.col("amount_n")).alias("industry_ticket"),
    )


def industry_benchmark(t: PaymentTables, industry: DataFrame | None = None, totals: DataFrame | None = None) -> DataFrame:
    """Each merchant's mean ticket against the mean ticket of its stored code.

    The industry mean pools every merchant's authorizations carrying that
    code (the merchant's own included) and is weighted by authorization.  A
    merchant appears when it has authorizations and some authorization has its
    code; without any amount under that code, industry figures are null.
    The gap is one exact fraction rounded once.  ``industry`` may supply
    precomputed :func:`industry_sums` (for example maintained incrementally).
    """
    if totals is None:
        totals = base.merchant_totals(base.authorizations(t, ["merchant_id", "amount"]))
    totals = totals.select("merchant_id", "amount_sum", "amount_n")
    sums = industry if industry is not None else industry_sums(t)
    ind = sums.select("mcc", F.col("amount_sum").alias("i_sum"), F.col("amount_n").alias("i_n"))
    m = t.merchants.select("merchant_id", "merchant_name", "mcc")
    joined = m.join(totals, "merchant_id").join(ind, "mcc")
    return joined.select(
        "merchant_id",
        "merchant_name",
        "mcc",
        exact.mean_money(F.col("amount_sum"), F.col("amount_n")).alias("merchant_ticket"),
        exact.mean_money(F.col("i_sum"), F.col("i_n")).alias("industry_ticket"),
        exact.mean_gap(F.col("amount_sum"), F.col("amount_n"), F.col("i_sum"), F.col("i_n")).alias("performance_gap"),
    )


def code_categories(t: PaymentTables) -> DataFrame:
    """One category text per code: the smallest non-null description among merchants holding it."""
    return (
        t.merchants.where(F.col("mcc").isNotNull())
        .groupBy("mcc")
        .agg(F.min("mcc_description").alias("category"))
    )


def _rank_order(*partition: str) -> Window:
    order = [
        F.col("total_revenue").desc_nulls_first(),
        F.col("mcc").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
    ]
    return Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)


CATEGORY_COLUMNS = ["mcc", "category", "total_revenue", "txn_count", "avg_ticket", "rank"]


def _category_columns(sums: DataFrame) -> list:
    return [
        F.col("amount_sum").cast("decimal(28,2)").alias("total_revenue"),
        F.col("txn_count"),
        exact.mean_money(F.col("amount_sum"), F.col("amount_n")).alias("avg_ticket"),
    ]


def category_insights(t: PaymentTables, k: int = 8, sums: DataFrame | None = None) -> DataFrame:
    """Each merchant's top ``k`` sales categories by revenue.

    Authorizations are grouped by their own code (null is a group) and named
    by :func:`code_categories`.  Ranked by revenue descending with null
    revenue first, then code and category ascending with nulls last.
    ``sums`` may supply precomputed totals by merchant and code.
    """
    if sums is None:
        sums = base.code_totals(base.authorizations(t, ["merchant_id", "mcc", "amount"]), ["merchant_id", "mcc"])
    named = sums.where(F.col("merchant_id").isNotNull()).join(code_categories(t), "mcc", "left")
    ranked = named.select("merchant_id", "mcc", "category", *_category_columns(named)).withColumn(
        "rank", F.row_number().over(_rank_order("merchant_id"))
    )
    return ranked.where(F.col("rank") <= k).select("merchant_id", *CATEGORY_COLUMNS)


def category_insights_platform(t: PaymentTables, k: int = 8) -> DataFrame:
    """Top ``k`` categories by revenue pooled over all merchants.

    The code-grain totals are reduced to ``k`` rows by a global top-k
    (``orderBy().limit()`` plans as a per-task partial top-k) before ranks
    are numbered, so no window ever sees more than ``k`` rows.
    """
    ua = base.authorizations(t, ["mcc", "amount"])
    sums = base.code_totals(ua, ["mcc"])
    named = sums.join(code_categories(t), "mcc", "left")
    cols = named.select("mcc", "category", *_category_columns(named))
    order = [
        F.col("total_revenue").desc_nulls_first(),
        F.col("mcc").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
    ]
    top = cols.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(_rank_order())).select(*CATEGORY_COLUMNS)


def category_insights_compat(t: PaymentTables, k: int = 8) -> DataFrame:
    """Top categories as a left join of authorizations to merchants on code computes them.

    Every input row counts.  A code held by merchants yields one row per
    distinct (code, description) pair among them, its revenue and count
    multiplied by the number of merchants holding that pair; the rows are
    never expanded, only the two aggregates are scaled.
    """
    sums = base.code_totals(t.auths.where(F.col("merchant_id").isNotNull()), ["merchant_id", "mcc"])
    pairs = (
        t.merchants.where(F.col("mcc").isNotNull())
        .groupBy("mcc", "mcc_description")
        .agg(F.count("*").alias("m"))
        .withColumnRenamed("mcc_description", "category")
    )
    joined = sums.join(pairs, "mcc", "left").withColumn("m", F.coalesce(F.col("m"), F.lit(1)))
    ranked = joined.select(
        "merchant_id",
        "mcc",
        "category",
        (F.col("amount_sum") * F.col("m")).cast("decimal(28,2)").alias("total_revenue"),
        (F.col("txn_count") * F.col("m")).alias("txn_count"),
        exact.mean_money(F.col("amount_sum"), F.col("amount_n")).alias("avg_ticket"),
    ).withColumn("rank", F.row_number().over(_rank_order("merchant_id")))
    return ranked.where(F.col("rank") <= k).select("merchant_id", *CATEGORY_COLUMNS)


def _display_name() -> F.Column:
    return (
        F.when(~is_blank(F.col("category")), F.col("category"))
        .when(~is_blank(F.col("mcc")), F.col("mcc"))
        .otherwise(F.lit("Unknown"))
    )


def top_categories(t: PaymentTables, k: int = 6, insights: DataFrame | None = None) -> DataFrame:
    """Each merchant's first ``k`` categories with a display name and revenue (0 when null)."""
    ci = insights if insights is not None else category_insights(t)
    return ci.where(F.col("rank") <= k).select(
        "merchant_id",
        "rank",
        _display_name().alias("name"),
        F.coalesce(F.col("total_revenue"), F.lit(0).cast("decimal(28,2)")).alias("revenue"),
    )


def revenue_top_categories(t: PaymentTables, k: int = 5, insights: DataFrame | None = None) -> DataFrame:
    """Each merchant's first ``k`` named categories, numbered 1..k in rank order."""
    ci = insights if insights is not None else category_insights(t)
    named = ci.where(~(is_blank(F.col("category")) & is_blank(F.col("mcc"))))
    w = Window.partitionBy("merchant_id").orderBy("rank")
    return (
        named.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select(
            "merchant_id",
            "position",
            _display_name().alias("name"),
            F.coalesce(F.col("total_revenue"), F.lit(0).cast("decimal(28,2)")).alias("revenue"),
        )
    )


def pricing_advice(t: PaymentTables, benchmark: DataFrame | None = None, signal: DataFrame | None = None) -> DataFrame:
    """Advise raising prices when the merchant's ticket is below its industry's,
    otherwise standardising premium tiers, quoting the ticket spread."""
    bench = benchmark if benchmark is not None else industry_benchmark(t)
    sig = signal if signal is not None else pricing_signal(t)
    zero = F.lit(0).cast("decimal(18,2)")
    m = (
        t.merchants.select("merchant_id")
        .join(bench.select("merchant_id", "merchant_ticket", "industry_ticket", "performance_gap"), "merchant_id", "left")
        .join(sig.select("merchant_id", "price_variance"), "merchant_id", "left")
    )
    mt = F.coalesce(F.col("merchant_ticket"), zero)
    it = F.coalesce(F.col("industry_ticket"), zero)
    gap = F.coalesce(F.col("performance_gap"), zero)
    spread = F.coalesce(F.col("price_variance"), F.lit(0.0))
    raise_prices = mt < it
    text = F.when(
        raise_prices,
        F.concat(
            F.lit("Average ticket "), two_places(mt), F.lit(" is "), two_places(it - mt),
            F.lit(" below the industry average of "), two_places(it),
            F.lit("; consider a 5-10% price increase on core items."),
        ),
    ).otherwise(
        F.concat(
            F.lit("Average ticket "), two_places(mt), F.lit(" is at or above the industry average of "),
            two_places(it), F.lit("; with a ticket spread of "), two_places(spread),
            F.lit(", standardise premium pricing tiers."),
        )
    )
    return m.select(
        "merchant_id",
        F.when(raise_prices, F.lit("raise_prices")).otherwise(F.lit("premium_tiers")).alias("advice"),
        text.alias("text"),
        (gap >= 0).alias("at_or_above_industry"),
    )
