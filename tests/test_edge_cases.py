"""Boundaries, nulls, ties and exact rounding on small hand-built tables."""

import datetime as dt
import json
import random
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from cardlens.operators import customers, filters, fraud, health, industry, lookups, rules, settlements
from cardlens.functions.order_stats import kth_smallest

from tables import T0, auth, fraud as fraud_row, merchant, settlement, tables


def by_id(df, key="merchant_id"):
    return {r[key]: r for r in df.collect()}


def test_health_boundaries_and_idle_merchant(spark):
    auths = [auth(f"a{i}", 1, status="APPROVED" if i < 5 else "DECLINED") for i in range(6)]
    auths += [auth(f"b{i}", 2, status="approved" if i < 1 else "declined") for i in range(6)]
    auths += [auth(f"c{i}", 4, status="APPROVED" if i < 23 else "DECLINED") for i in range(160)]
    t = tables(spark, [merchant(1), merchant(2), merchant(3), merchant(4)], auths)
    h = by_id(health.health_scores(t))
    assert (h[1].health_score, h[1].status) == (Decimal("80.00"), "Good")
    assert (h[2].health_score, h[2].status) == (Decimal("60.00"), "Fair")
    assert (h[3].health_score, h[3].approval_rate, h[3].fraud_rate, h[3].status) == (Decimal("55.00"), 0, 0, "Poor")
    assert h[4].approval_rate == Decimal("14.38")


def test_health_counts_each_authorization_once_and_compat_weights_events(spark):
    auths = [auth("a", 1, status="APPROVED"), auth("a", 1, status="APPROVED"), auth("b", 1, status="DECLINED")]
    frauds = [fraud_row("f1", "a"), fraud_row("f2", "a")]
    t = tables(spark, [merchant(1)], auths[:1] + auths[2:], frauds)
    h = by_id(health.health_scores(t))[1]
    assert (h.approval_rate, h.fraud_rate) == (Decimal("50.00"), Decimal("50.00"))
    c = by_id(health.health_scores(t, compat=True))[1]
    assert (c.approval_rate, c.fraud_rate) == (Decimal("66.67"), Decimal("66.67"))
    # a re-delivered copy changes nothing in the default mode
    t2 = tables(spark, [merchant(1)], auths, frauds)
    assert by_id(health.health_scores(t2))[1] == h


def test_performance_compat_is_case_sensitive(spark):
    t = tables(spark, [merchant(1)], [auth("a", 1, status="APPROVED"), auth("b", 1, status="approved")])
    assert by_id(health.merchant_performance(t))[1].approval_rate == Decimal("100.00")
    assert by_id(health.merchant_performance(t, compat=True))[1].approval_rate == Decimal("50.00")


def test_status_with_trailing_space_is_neither(spark):
    t = tables(spark, [merchant(1)], [auth("a", 1, status="APPROVED "), auth("b", 1, status="DECLINED")])
    r = by_id(health.transaction_health(t))[1]
    assert (r.approval_rate, r.decline_rate) == (Decimal("0.00"), Decimal("50.00"))


def test_pricing_signal_single_amount_has_no_deviation(spark):
    t = tables(spark, [merchant(1)], [auth("a", 1, amount="10.005"[:5])])
    r = by_id(health.pricing_signal(t))[1]
    assert r.avg_ticket == Decimal("10.00") and r.price_variance is None


def test_segments_counts_and_percentile_example(spark):
    rows = [auth("x", 1, card="one")]
    rows += [auth(f"r{i}", 1, card="two") for i in range(2)]
    rows += [auth(f"t{i}", 1, card="ten") for i in range(10)]
    rows += [auth(f"e{i}", 1, card="eleven") for i in range(11)]
    t = tables(spark, [merchant(1)], rows)
    s = by_id(customers.customer_segments(t))[1]
    assert (s.one_time, s.regular) == (1, 2)
    spend = [auth(f"s{v}", 2, card=f"c{v}", amount=str(v)) for v in (10, 20, 30, 40)]
    t = tables(spark, [merchant(2)], spend)
    assert by_id(customers.customer_segments(t))[2].high_spender == 1


def test_repeat_rate_counts_null_card_customer(spark):
    rows = [auth("a1", 1, card="A"), auth("a2", 1, card="A"), auth("n1", 1, card=None)]
    t = tables(spark, [merchant(1)], rows)
    r = by_id(customers.repeat_analysis(t))[1]
    assert (r.repeat_rate, r.new_customer_rate, r.total_customers) == (Decimal("50.00"), Decimal("50.00"), 1)


def test_kth_smallest_matches_sorting_with_a_hot_group(spark):
    rnd = random.Random(3)
    rows = [(1, float(rnd.randint(0, 50))) for _ in range(3000)]  # one hot group with many ties
    rows += [(g, rnd.random() * 100) for g in range(2, 40) for _ in range(rnd.randint(1, 30))]
    df = spark.createDataFrame(rows, "g long, v double")
    counts = df.groupBy("g").agg(F.count("*").alias("n")).select("g", ((F.col("n") - 1) * 3 / 4).cast("long").alias("k"))
    got = {r.g: r.kth for r in kth_smallest(df, ["g"], "v", counts, partitions=7).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for gg, v in rows if gg == g)
        assert got[g] == vals[(len(vals) - 1) * 3 // 4]
        # the cutoff rule equals numpy's interpolated percentile for "strictly above"
        p75 = np.percentile(vals, 75)
        assert sum(v > p75 for v in vals) == sum(v > got[g] for v in vals)


def test_only_large_merchants_are_split_to_find_high_spenders(spark, monkeypatch):
    rnd = random.Random(5)
    means = {1: [rnd.randint(1, 9) for _ in range(60)], 2: [rnd.randint(1, 9) for _ in range(20)], 3: [4], 4: [None, 3, 5]}
    auths = [auth(f"{m}-{i}", m, f"c{i}", None if v is None else str(v)) for m, values in means.items() for i, v in enumerate(values)]
    t = tables(spark, [merchant(m) for m in means], auths)
    priced = {m: [v for v in values if v is not None] for m, values in means.items()}
    expected = {m: sum(v > np.percentile(values, 75) for v in values) for m, values in priced.items()}
    split = []

    def seen(values, *args, **kwargs):
        split.extend(r.merchant_id for r in values.select("merchant_id").distinct().collect())
        return kth_smallest(values, *args, **kwargs)

    monkeypatch.setattr(customers, "kth_smallest", seen)
    assert {m: r.high_spender for m, r in by_id(customers.customer_segments(t)).items()} == expected and split == []
    monkeypatch.setattr(customers, "SORTED_AT_ONCE", 30)
    assert {m: r.high_spender for m, r in by_id(customers.customer_segments(t)).items()} == expected and split == [1]


def test_equal_means_are_no_high_spenders(spark):
    # One sale of 0.10 and three of 0.10 have the same mean.
    auths = [auth("a", 1, "x", "0.10")] + [auth(f"b{i}", 1, "y", "0.10") for i in range(3)]
    r = by_id(customers.customer_segments(tables(spark, [merchant(1)], auths)))[1]
    assert (r.high_spender, r.regular, r.one_time) == (0, 1, 1)


def test_fraud_alerts_cut_limit_and_order(spark):
    auths = [auth("a", 1)]
    frauds = [fraud_row("f70", "a", score=70, time=T0)]
    frauds += [fraud_row(f"f{i}", "a", score=71 + i, time=T0 + dt.timedelta(hours=i)) for i in range(4)]
    frauds += [fraud_row("fz", "a", score=99, time=None), fraud_row("fy", "a", score=80, time=T0 + dt.timedelta(hours=3))]
    t = tables(spark, [merchant(1), merchant(2)], auths, frauds)
    r = by_id(fraud.fraud_alerts(t))
    assert r[2].critical_fraud_alerts_count == 0 and r[2].alerts == []
    scores = [a.risk_score for a in r[1].alerts]
    assert r[1].critical_fraud_alerts_count == 5
    assert scores[0] == 99  # null time first
    assert scores[1:3] == [74, 80]  # equal times: f3 before fy by fraud_id
    assert 70 not in scores


def test_fraud_label_keeps_capitals(spark):
    t = tables(spark, [merchant(1)], [auth("a", 1)], [fraud_row("f", "a", ftype="ATM_skimming")])
    assert fraud.fraud_breakdown(t).first().label == "ATM Skimming"


def test_search_is_literal(spark):
    df = spark.createDataFrame([("50% off",), ("a.b",), ("axb",), (None,)], "s string")
    assert [r.s for r in filters.search(df, "%", ["s"]).collect()] == ["50% off"]
    assert [r.s for r in filters.search(df, ".", ["s"]).collect()] == ["a.b"]
    assert filters.search(df, "", ["s"]).count() == 4


def test_end_date_is_inclusive(spark):
    end = dt.datetime(2025, 3, 5, 23, 59, 59, 999999)
    t = tables(spark, [merchant(1)], [auth("a", 1, time=end), auth("b", 1, time=end + dt.timedelta(microseconds=1)), auth("c", 1, time=None)])
    kept = filters.between_dates(t.auths, "2025-03-05", "2025-03-05")
    assert [r.auth_id for r in kept.collect()] == ["a"]
    assert filters.between_dates(t.auths, None, None).count() == 3
    assert filters.in_period(t.auths, "Today", "2025-03-06").count() == 1


def test_latest_settlement_wins(spark):
    t = tables(
        spark,
        [merchant(1)],
        [auth("a", 1), auth("b", 1)],
        settlements=[settlement("a", date=dt.date(2025, 3, 5)), settlement("a", amount="12.00", date=dt.date(2025, 3, 9)), settlement("a", date=None)],
    )
    r = by_id(settlements.settlement_status(t), "auth_id")
    assert r["a"].settlement_amount == Decimal("12.00") and r["a"].status == "success"
    assert r["b"].status == "error" and r["b"].settlement_amount is None


def test_category_compat_multiplies_by_sharing_merchants(spark):
    ms = [merchant(i, mcc="5999", desc="Misc") for i in (1, 2, 3)]
    t = tables(spark, ms, [auth("a", 1, mcc="5999")])
    r = industry.category_insights_compat(t).where("merchant_id = 1").first()
    assert (r.total_revenue, r.txn_count) == (Decimal("30.00"), 3)
    d = industry.category_insights(t).where("merchant_id = 1").first()
    assert (d.total_revenue, d.txn_count) == (Decimal("10.00"), 1)


def test_rules_are_strict_at_thresholds(spark):
    # approval 85.00, decline 15.00, repeat 30.00 is not below 30: nothing but the fallback fires
    rows = [auth(f"a{i}", 1, card=f"c{i % 14}", status="APPROVED" if i < 17 else "DECLINED") for i in range(20)]
    t = tables(spark, [merchant(1)], rows)
    recs = rules.recommendations(t).collect()
    rep = by_id(customers.repeat_analysis(t))[1].repeat_rate
    assert rep == Decimal("42.86")
    assert [r.type for r in recs] == ["Revenue Booster"] and recs[0].priority == "Medium"
    alerts = rules.merchant_alerts(t).collect()
    assert [a.type for a in alerts] == ["info"]


def test_idle_merchant_gets_retention_and_payment_recommendations(spark):
    t = tables(spark, [merchant(1)], [])
    assert [r.type for r in rules.recommendations(t).orderBy("position").collect()] == ["Retention", "Payment UX"]


def test_lookup_parameters(spark):
    # Requests made up for the test.
    req = [
        ("r1", "a", "g", "get_merchant_performance", [("merchant_id", " +1 ")], T0),
        ("r2", "a", "g", "get_merchant_performance", [("merchant_id", "abc")], T0),
        ("r3", "a", "g", "get_fraud_alerts", [("merchant_id", "9"), ("merchant_id", "1")], T0),
        ("r4", "a", "g", "get_settlement_status", None, T0),
        ("r5", "a", "g", "get_fraud_alerts", [("locale", "en")], T0),
        ("r6", "a", "g", None, [], T0),
        ("r7", "a", "g", "get_settlement_status", [("auth_id", "a")], T0),
        ("r8", "a", "g", "get_merchant_performance", [("merchant_id", "77")], T0),
    ]
    t = tables(spark, [merchant(1)], [auth("a", 1)], settlements=[settlement("a")], requests=req)
    r = by_id(lookups.agent_lookup_answers(t), "request_id")
    assert r["r1"].status == "success" and r["r1"].merchant_id == 1
    assert r["r2"].status == "error" and r["r2"].merchant_id is None
    assert r["r3"].merchant_id == 1 and json.loads(r["r3"].body)["critical_fraud_alerts_count"] == 0
    assert r["r4"].status == "error" and r["r4"].auth_id == ""
    assert r["r5"].status == "success" and r["r5"].merchant_id == 0
    assert r["r6"].status == "error"
    body = json.loads(r["r7"].body)
    assert r["r7"].status == "success" and body["settlement_amount"] == 10.0 and body["date"] == "2025-03-05"
    assert r["r8"].status == "error"


def test_global_positions_across_partitions(spark):
    from cardlens.functions.order_stats import global_positions

    rnd = random.Random(5)
    names = [rnd.choice(["b", "a", "Z", "é", None, "a "]) for _ in range(500)]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "merchant_id long, merchant_name string")
    got = global_positions(df, [F.col("merchant_name").asc_nulls_last(), F.col("merchant_id").asc()], partitions=7)
    want = sorted(range(500), key=lambda i: (names[i] is None, (names[i] or "").encode(), i))
    assert {r.merchant_id: r.position for r in got.collect()} == {mid: pos + 1 for pos, mid in enumerate(want)}


def test_settlement_status_for_given_ids(spark):
    t = tables(spark, [merchant(1)], [auth("a", 1), auth("b", 1)], settlements=[settlement("a")])
    got = {r.auth_id: r.status for r in settlements.settlement_status(t, ["a", "zz", "a"]).collect()}
    assert got == {"a": "success", "zz": "error"}


def test_dashboard_compat_passes_through(spark):
    from cardlens.plans import dashboard

    auths = [auth("a", 1, status="APPROVED"), auth("b", 1, status="DECLINED")]
    t = tables(spark, [merchant(1)], auths, [fraud_row("f1", "a"), fraud_row("f2", "a")])
    row = dashboard.merchant_dashboards(t, compat=True).first()
    assert row.health_score.fraud_rate == Decimal("66.67")
    assert dashboard.merchant_dashboards(t).first().health_score.fraud_rate == Decimal("50.00")


def test_period_presets():
    assert filters.period_bounds("Today", "2025-12-31") == (dt.date(2025, 12, 31), dt.date(2025, 12, 31))
    start, end = filters.period_bounds("7d", "2025-12-31")
    assert (end - start).days + 1 == 8
    assert filters.period_bounds("YTD", "2025-03-05") == (dt.date(2025, 1, 1), dt.date(2025, 3, 5))
    assert filters.period_bounds("All Time", "2025-03-05") == (None, None)


def test_merchant_selection(spark):
    import pytest

    t = tables(spark, [merchant(0), merchant(-3), merchant(5)], [auth("a", 0), auth("b", -3), auth("c", 5), auth("d", None)])
    assert sorted(r.auth_id for r in filters.for_merchants(t.auths, [0, -3, 0, 99]).collect()) == ["a", "b"]
    assert filters.for_merchants(t.auths, None).count() == 4
    assert filters.for_merchants(t.auths, []).count() == 0
    ids = spark.createDataFrame([(5,), (5,)], "merchant_id long")
    assert [r.auth_id for r in filters.for_merchants(t.auths, ids).collect()] == ["c"]
    with pytest.raises(TypeError):
        filters.for_merchants(t.auths, ["5"])


def test_question_intents(spark):
    from cardlens.operators import activity

    # Questions made up for the test.
    rows = [
        (1, 1, T0, "Why is WEEKEND revenue down?"),
        (2, 1, T0, "Is this a brisk day?"),
        (3, 1, T0, "How do I compare with my industry?"),
        (4, 1, T0, "Which product sells best? Any fraud?"),
        (5, 1, T0, "¿Cuántos clientes?"),
        (6, 1, T0, " \t \n"),
        (7, 1, T0, None),
        (8, None, T0, "customer loyalty"),
    ]
    t = tables(spark, [merchant(1)], [], questions=rows)
    got = {r.question_id: r.intent for r in activity.question_intents(t).collect()}
    assert got == {1: "revenue", 2: "fraud", 3: "benchmark", 4: "fraud", 5: "general", 8: "retention"}
