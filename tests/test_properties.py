"""Properties: exact rounding against fractions, invariants across jobs, and
results that do not depend on how data is partitioned."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardlens import jobs
from cardlens.functions import exact


def half_away(fr: Fraction, places: int) -> Decimal:
    scaled = fr * 10**places
    whole = (abs(scaled.numerator) * 2 + scaled.denominator) // (2 * scaled.denominator)
    return (Decimal(whole if fr >= 0 else -whole) / Decimal(10**places)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9), st.integers(0, 10**9), st.integers(1, 10**9)), min_size=200, max_size=200))
def test_exact_rounding_matches_fractions(spark, rows):
    df = spark.createDataFrame(rows, "s long, n long, a long, d long")
    out = df.select(
        exact.mean_money((F.col("s") / 100).cast("decimal(28,2)"), F.col("n")).alias("mean"),
        exact.rate(F.least(F.col("a"), F.col("d")), F.col("d")).alias("rate"),
        exact.mean_gap((F.col("s") / 100).cast("decimal(28,2)"), F.col("n"), (F.col("a") / 100).cast("decimal(28,2)"), F.col("d")).alias("gap"),
    ).collect()
    for (s, n, a, d), r in zip(rows, out):
        assert r.mean == half_away(Fraction(s, 100 * n), 2)
        assert r.rate == half_away(Fraction(100 * min(a, d), d), 2)
        assert r.gap == half_away(Fraction(s, 100 * n) - Fraction(a, 100 * d), 2)


def test_boundary_ratios():
    # 23 of 160 is 14.375 exactly; doubles give 14.37
    assert half_away(Fraction(2300, 160), 2) == Decimal("14.38")


def test_hourly_counts_sum_to_merchant_count(spark, data_root):
    tables = str(data_root / "odd")
    hours = jobs.peak_hours(spark, tables).groupBy("merchant_id").agg(F.sum("transaction_count").alias("h"))
    perf = jobs.merchant_performance(spark, tables).where("transaction_count > 0").select("merchant_id", "transaction_count")
    joined = perf.join(hours, "merchant_id", "full")
    assert joined.where(F.col("h").isNull() | F.col("transaction_count").isNull() | (F.col("h") != F.col("transaction_count"))).count() == 0


def test_scores_stay_in_range(spark, data_root):
    for scale in ("odd", "sf0.01"):
        h = jobs.health_scores(spark, str(data_root / scale))
        assert h.where((F.col("health_score") < 35) | (F.col("health_score") > 85)).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_root):
    tables = str(data_root / "odd")
    names = ["customer_segments", "fraud_monitor", "category_insights", "merchant_directory", "settlement_status"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results[parts] = {n: sorted(map(repr, getattr(jobs, n)(spark, tables).collect())) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for n in names:
        assert results["3"][n] == results["13"][n], n
