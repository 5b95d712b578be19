"""Customer views.  A customer is a (merchant, masked card) pair; a merchant's
authorizations without a card form one customer.

Everything starts from ``customer_totals``: one aggregation of unique
authorizations keyed on (merchant, card).  The card splits a busy merchant
across many reducers, and partial aggregation collapses repeat visits inside
each map task, so the customer grain is skew-safe.

High spenders are customers whose mean spend is strictly above the
interpolated 75th percentile of customer means.  For a value ``x`` of the
set, ``x > p75`` holds exactly when ``x`` is above the value at zero-based
position ``floor(0.75 * (n - 1))``: the interpolated cutoff lies between that
value and the next one, and no member of the set falls strictly between
them.  So the cutoff only needs one exact order statistic per merchant,
which :func:`cardlens.functions.order_stats.kth_smallest` finds without
sorting a whole merchant in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions import exact
from cardlens.functions.lineage import share
from cardlens.functions.order_stats import kth_smallest, upper_quartile_position
from cardlens.operators import base
from cardlens.sources.tables import PaymentTables

# Share of a merchant's customers assumed active on each weekday, Monday to Sunday.
WEEKDAY_WEIGHTS = ("0.12", "0.15", "0.18", "0.17", "0.22", "0.31", "0.28")

# Customers of one merchant that a single task may sort by their mean spend.
SORTED_AT_ONCE = 100_000

# Size of sketches of distinct cards, as a power of two.
SKETCH_BITS = 14

# Labelled segment rows: (position, label, count column).
SEGMENTS = ((1, "High Spenders", "high_spender"), (2, "Regular", "regular"), (3, "One-time", "one_time"))


def about_distinct(column: str) -> F.Column:
    """Approximate number of distinct values, with a standard error below one percent.

    A sketch of few values takes a few bytes, so a task can keep one for each of many merchants.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS)), F.lit(0))


def customer_totals(t: PaymentTables) -> DataFrame:
    """``merchant_id, card_number_masked, txn_count, spend_sum, spend_n, mean_spend``.

    ``mean_spend`` is the mean of non-null amounts as a double, used only to
    order customers; displayed means are rounded exactly from the sums. It is
    taken from whole cents, so customers with equal means compare as equal.
    """
    ua = base.authorizations(t, ["merchant_id", "card_number_masked", "amount"])
    return with_mean_spend(base.card_totals(ua))


def with_mean_spend(cards: DataFrame) -> DataFrame:
    """``cards`` (``spend_sum``, ``spend_n``) with ``mean_spend`` as in :func:`customer_totals`."""
    return cards.withColumn("mean_spend", (F.col("spend_sum") * 100).cast("double") / F.col("spend_n") / 100)


def shared_customer_totals(t: PaymentTables) -> DataFrame:
    """:func:`customer_totals` shared (persisted), for jobs that read the
    customer grain several times (counts, the cutoff's order statistic, the
    final join): it is aggregated from the authorizations once."""
    return share(customer_totals(t))


def merchant_cutoffs(cards: DataFrame) -> DataFrame:
    """``merchant_id, cutoff``: each merchant's lower neighbour of the exact 75th percentile."""
    counts = (
        cards.where(F.col("mean_spend").isNotNull())
        .groupBy("merchant_id")
        .agg(F.count("*").alias("n"))
        .select("merchant_id", upper_quartile_position("n").alias("k"))
    )
    return kth_smallest(cards, ["merchant_id"], "mean_spend", counts).withColumnRenamed("kth", "cutoff")


def platform_cutoff(cards: DataFrame) -> DataFrame:
    """A one-row ``cutoff``: lower neighbour of the exact 75th percentile over all customers."""
    counts = cards.where(F.col("mean_spend").isNotNull()).agg(F.count("*").alias("n"))
    return kth_smallest(cards, [], "mean_spend", counts.select(upper_quartile_position("n").alias("k"))).withColumnRenamed(
        "kth", "cutoff"
    )


def approximate_platform_cutoff(cards: DataFrame, accuracy: int = 10000) -> DataFrame:
    """A one-row ``cutoff`` from a mergeable quantile sketch.

    ``percentile_approx`` with accuracy ``a`` is within ``1/a`` of the exact
    rank, well inside the 74th-76th percentile band, and each task only
    ships a fixed-size sketch.
    """
    return cards.where(F.col("mean_spend").isNotNull()).agg(
        F.percentile_approx("mean_spend", 0.75, accuracy).alias("cutoff")
    )


def customer_counts(cards: DataFrame, approximate: bool = False) -> DataFrame:
    """Per merchant: all ``customers``, those of each kind, and ``priced`` ones, whose mean spend is known.

    ``total_customers`` are the distinct cards, counted exactly or approximately.
    """
    distinct_cards = about_distinct("card_number_masked") if approximate else F.count("card_number_masked")
    return cards.groupBy("merchant_id").agg(
        F.count("*").alias("customers"),
        distinct_cards.alias("total_customers"),
        F.count_if(F.col("txn_count") == 1).alias("one_time"),
        F.count_if(F.col("txn_count") > 1).alias("repeat"),
        F.count_if(F.col("txn_count").between(2, 10)).alias("regular"),
        F.count("mean_spend").alias("priced"),
    )


def _merchant_segments(cards: DataFrame, counts: DataFrame) -> DataFrame:
    """Segments with a cutoff per merchant; no customer is compared with it, as the rank at its position
    tells how many spend more. Only merchants of more than SORTED_AT_ONCE customers are split to be sorted."""
    counts = counts.withColumn("k", upper_quartile_position("priced"))
    priced = cards.where(F.col("mean_spend").isNotNull()).select("merchant_id", "mean_spend")
    large = counts.where(F.col("priced") > SORTED_AT_ONCE).select("merchant_id", "priced", "k")
    split = None
    if not large.isEmpty():
        # Each stands for many customers, so there are few of them.
        ids = F.broadcast(large.select("merchant_id"))
        cutoffs = kth_smallest(priced.join(ids, "merchant_id", "left_semi"), ["merchant_id"], "mean_spend", large, upto="not_above")
        split = large.join(cutoffs, "merchant_id").select("merchant_id", (F.col("priced") - F.col("not_above")).alias("above"))
        priced = priced.join(ids, "merchant_id", "left_anti")
    downward = Window.partitionBy("merchant_id").orderBy(F.col("mean_spend").desc())
    ranked = priced.select("merchant_id", F.row_number().over(downward).alias("row"), (F.rank().over(downward) - 1).cast("long").alias("above"))
    above = ranked.join(counts.select("merchant_id", "priced", "k"), "merchant_id").where(F.col("row") == F.col("priced") - F.col("k")).select("merchant_id", "above")
    high = F.coalesce(F.col("above"), F.lit(0).cast("long")).alias("high_spender")
    return counts.join(above if split is None else above.unionByName(split), "merchant_id", "left").select("merchant_id", "one_time", "regular", high)


def _segment_counts(cards: DataFrame, is_high: F.Column) -> DataFrame:
    return cards.groupBy("merchant_id").agg(
        F.count_if(F.col("txn_count") == 1).alias("one_time"),
        F.count_if(F.col("txn_count").between(2, 10)).alias("regular"),
        F.count_if(is_high).alias("high_spender"),
    )


def _with_merchant_cutoff(cards: DataFrame) -> DataFrame:
    return cards.join(merchant_cutoffs(cards), "merchant_id", "left")


def _with_single_cutoff(cards: DataFrame, cutoff: DataFrame) -> DataFrame:
    # The cutoff is exactly one row, so broadcasting it is bounded by construction.
    one = F.broadcast(cutoff.withColumn("_one", F.lit(1)))
    return cards.withColumn("_one", F.lit(1)).join(one, "_one", "left").drop("_one")


def customer_segments(
    t: PaymentTables, cutoff: str = "merchant", cards: DataFrame | None = None, counts: DataFrame | None = None
) -> DataFrame:
    """One-time (1 authorization), regular (2-10) and high-spending customers per merchant.

    ``cutoff="merchant"`` takes the spend cutoff per merchant;
    ``"platform"`` takes one exact cutoff over every customer;
    ``"approximate"`` takes one sketch-based platform cutoff.
    ``counts`` may supply the :func:`customer_counts` of ``cards``.
    """
    c = cards if cards is not None else shared_customer_totals(t)
    if cutoff == "merchant":
        return _merchant_segments(c, counts if counts is not None else share(customer_counts(c)))
    if cutoff == "platform":
        with_cut = _with_single_cutoff(c, platform_cutoff(c))
    elif cutoff == "approximate":
        with_cut = _with_single_cutoff(c, approximate_platform_cutoff(c))
    else:
        raise ValueError(f"unknown cutoff {cutoff!r}")
    return _segment_counts(with_cut, F.col("mean_spend") > F.col("cutoff"))


def customer_profiles(t: PaymentTables) -> DataFrame:
    """Per-customer count, spend, segment label and high-spender flag (merchant cutoff)."""
    with_cut = _with_merchant_cutoff(shared_customer_totals(t))
    return with_cut.select(
        "merchant_id",
        "card_number_masked",
        "txn_count",
        F.col("spend_sum").cast("decimal(28,2)").alias("total_spend"),
        exact.mean_money(F.col("spend_sum"), F.col("spend_n")).alias("mean_spend"),
        F.when(F.col("txn_count") == 1, F.lit("One-time"))
        .when(F.col("txn_count") <= 10, F.lit("Regular"))
        .otherwise(F.lit("Frequent"))
        .alias("segment"),
        F.coalesce(F.col("mean_spend") > F.col("cutoff"), F.lit(False)).alias("high_spender"),
    )


def repeat_analysis(
    t: PaymentTables, approximate: bool = False, cards: DataFrame | None = None, counts: DataFrame | None = None
) -> DataFrame:
    """Shares of customers seen more than once and exactly once, and distinct cards.

    The null-card customer counts in both rates but not in
    ``total_customers``.  With ``approximate=True`` the distinct-card count
    comes from HyperLogLog sketches (relative error about 1%).
    ``counts`` may supply :func:`customer_counts`.
    """
    if counts is None:
        c = cards if cards is not None else customer_totals(t)
        counts = customer_counts(c, approximate)
    return counts.select(
        "merchant_id",
        exact.rate(F.col("repeat"), F.col("customers")).alias("repeat_rate"),
        exact.rate(F.col("one_time"), F.col("customers")).alias("new_customer_rate"),
        F.col("total_customers").cast("long").alias("total_customers"),
    )


def segment_shares(t: PaymentTables, segments: DataFrame | None = None) -> DataFrame:
    """Three labelled segment rows per merchant with whole-percent shares of their sum."""
    seg = segments if segments is not None else customer_segments(t)
    m = t.merchants.select("merchant_id").join(seg, "merchant_id", "left")
    counts = {name: F.coalesce(F.col(name), F.lit(0).cast("long")) for _, _, name in SEGMENTS}
    total = counts["high_spender"] + counts["regular"] + counts["one_time"]
    rows = F.array(
        *[
            F.struct(
                F.lit(pos).alias("position"),
                F.lit(label).alias("segment"),
                counts[name].alias("count"),
                exact.whole_percent(counts[name], total).alias("share_pct"),
            )
            for pos, label, name in SEGMENTS
        ]
    )
    return m.select("merchant_id", F.inline(rows))


def retention_status(t: PaymentTables, repeat: DataFrame | None = None) -> DataFrame:
    """Healthy retention above a 40% repeat rate, else at risk; target is 30%."""
    r = repeat if repeat is not None else repeat_analysis(t)
    m = t.merchants.select("merchant_id").join(r.select("merchant_id", "repeat_rate"), "merchant_id", "left")
    rate = F.coalesce(F.col("repeat_rate"), F.lit(0).cast("decimal(10,2)"))
    return m.select(
        "merchant_id",
        rate.alias("repeat_rate"),
        F.when(rate > 40, F.lit("Healthy retention")).otherwise(F.lit("Low retention risk")).alias("retention"),
        (rate > 30).alias("above_target"),
    )


def _weekday_customers(t: PaymentTables, approximate: bool) -> DataFrame:
    """``merchant_id, total`` distinct cards and ``active``, those seen on each weekday from Monday."""
    ua = base.authorizations(t, ["merchant_id", "card_number_masked", "transaction_time"])
    carded = ua.where(F.col("merchant_id").isNotNull() & F.col("card_number_masked").isNotNull())
    # One bit for each weekday on which a card was seen; cards without a time have none.
    bit = F.coalesce(F.expr("shiftleft(1, weekday(transaction_time))"), F.lit(0))
    visits = carded.select("merchant_id", "card_number_masked", bit.alias("bit"))
    cards = visits.groupBy("merchant_id", "card_number_masked").agg(F.bit_or("bit").alias("days"))
    exactly = [F.count_if(F.col("days").bitwiseAND(F.lit(1 << d)) > 0) for d in range(7)]
    if not approximate:
        return cards.groupBy("merchant_id").agg(F.count("*").alias("total"), F.array(*exactly).alias("active"))
    sketched = visits.groupBy("merchant_id", "bit").agg(about_distinct("card_number_masked").alias("n"))
    by_day = [F.max(F.when(F.col("bit") == 1 << d, F.col("n"))) for d in range(7)]
    active = sketched.groupBy("merchant_id").agg(F.array(*by_day).alias("active"))
    return cards.groupBy("merchant_id").agg(F.count("*").alias("total")).join(active, "merchant_id")


def weekly_activity(t: PaymentTables, approximate: bool = False) -> DataFrame:
    """Estimated and observed active customers per weekday (1 = Monday .. 7 = Sunday).

    The estimate is the merchant's distinct cards times a fixed weekday
    share; the observation counts distinct cards active on that weekday.
    Both come from one pass over the authorizations. With ``approximate=True``
    the observation comes from HyperLogLog sketches instead.
    """
    days = F.array(
        *[F.struct(F.lit(i + 1).alias("day"), F.lit(Decimal(w)).alias("weight")) for i, w in enumerate(WEEKDAY_WEIGHTS)]
    )
    seen = t.merchants.select("merchant_id").join(_weekday_customers(t, approximate), "merchant_id", "left")
    estimate = F.round(F.coalesce(F.col("total"), F.lit(0)).cast("decimal(20,0)") * F.col("weight"), 0).cast("long")
    return seen.select("*", F.inline(days)).select(
        "merchant_id",
        "day",
        estimate.alias("estimated_active"),
        F.coalesce(F.get("active", F.col("day") - 1), F.lit(0)).cast("long").alias("observed_active"),
    )
