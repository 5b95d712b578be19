"""Tasks stay small however much data there is."""

import datetime as dt
import re

from pyspark.sql import functions as F

from cardlens.operators import alert_history, base, customers
from cardlens.sources.tables import BYTES_PER_PART, FEW_PARTS, PaymentTables, parts_for
from tables import T0, auth, merchant, tables


def test_deduplication_has_more_partitions_for_more_data(spark):
    assert parts_for(BYTES_PER_PART) is None
    assert parts_for(600 * BYTES_PER_PART) == 600
    rows = spark.range(500).select((F.col("id") % 300).cast("string").alias("auth_id"), F.lit(1).cast("long").alias("merchant_id"))
    t = PaymentTables(auths=rows, auth_parts=3 * FEW_PARTS)
    unique = base.authorizations(t.replace(merchants=rows), ["merchant_id"])
    assert unique.rdd.getNumPartitions() == 3 * FEW_PARTS
    assert unique.count() == 300


def test_sketches_of_few_cards_are_small_and_exact(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") < 15, 1).otherwise(2).alias("merchant"), F.col("id").cast("string").alias("card"))
    found = {r.merchant: r.n for r in rows.groupBy("merchant").agg(customers.about_distinct("card").alias("n")).collect()}
    assert found[1] == 15
    assert abs(found[2] - 19_985) < 0.05 * 19_985
    sketch = rows.where("merchant = 1").agg(F.length(F.hll_sketch_agg("card", customers.SKETCH_BITS)).alias("size")).first()
    assert sketch.size < 200


def test_alert_history_spreads_merchants_days(spark):
    days = [T0 + dt.timedelta(days=d) for d in range(40)]
    auths = [auth(f"A{m}-{d}", m, status="DECLINED" if d % 3 else "APPROVED", time=day) for m in (1, 2) for d, day in enumerate(days)]
    few = tables(spark, [merchant(1), merchant(2)], auths)
    many = PaymentTables(merchants=few.merchants, auths=few.auths, frauds=few.frauds, auth_parts=3 * FEW_PARTS)
    found = alert_history.alert_history(many)
    plan = found._jdf.queryExecution().executedPlan().toString()
    by_merchant = re.findall(r"hashpartitioning\(merchant_id#\d+L, (?:date#\d+, )?(\d+)\)", plan)
    assert by_merchant.count(str(3 * FEW_PARTS)) >= 2
    assert sorted(map(repr, found.collect())) == sorted(map(repr, alert_history.alert_history(few).collect()))
