"""Approximate jobs stay within their error bounds of the exact jobs."""

from pyspark.sql import functions as F

from cardlens import jobs


def within(approx, exact):
    return abs(approx - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_approximate_distinct_cards(spark, data_root):
    tables = str(data_root / "sf0.01")
    ex = {r.merchant_id: r for r in jobs.repeat_analysis(spark, tables).collect()}
    ap = {r.merchant_id: r for r in jobs.approx_repeat_analysis(spark, tables).collect()}
    assert ex.keys() == ap.keys()
    for k, r in ex.items():
        assert (ap[k].repeat_rate, ap[k].new_customer_rate) == (r.repeat_rate, r.new_customer_rate)
        assert within(ap[k].total_customers, r.total_customers)
    exw = {(r.merchant_id, r.day): r for r in jobs.weekly_activity(spark, tables).collect()}
    apw = {(r.merchant_id, r.day): r for r in jobs.approx_weekly_activity(spark, tables).collect()}
    assert exw.keys() == apw.keys()
    for k, r in exw.items():
        assert apw[k].estimated_active == r.estimated_active
        assert (apw[k].observed_active == 0) == (r.observed_active == 0)
        assert within(apw[k].observed_active, r.observed_active)


def test_approximate_cutoff_lies_between_neighbouring_percentiles(spark, data_root):
    tables = str(data_root / "sf0.01")
    ap = {r.merchant_id: r for r in jobs.approx_customer_segments(spark, tables).collect()}
    ex = {r.merchant_id: r for r in jobs.customer_segments_platform_cutoff(spark, tables).collect()}
    from cardlens.operators import customers
    from cardlens.sources.tables import load_tables

    cards = customers.customer_totals(load_tables(spark, tables)).where(F.col("mean_spend").isNotNull())
    lo, hi = cards.approxQuantile("mean_spend", [0.74, 0.76], 0.0)
    above = cards.groupBy("merchant_id").agg(
        F.count_if(F.col("mean_spend") > hi).alias("at_hi"), F.count_if(F.col("mean_spend") > lo).alias("at_lo")
    )
    for r in above.collect():
        assert r.at_hi <= ap[r.merchant_id].high_spender <= r.at_lo
        assert (ap[r.merchant_id].one_time, ap[r.merchant_id].regular) == (ex[r.merchant_id].one_time, ex[r.merchant_id].regular)
