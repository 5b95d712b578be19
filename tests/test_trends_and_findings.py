"""Daily volume, cohorts, period changes, settlement findings, card velocity and
question answers on small made-up tables, with expected values written by hand."""

import datetime as dt
from decimal import Decimal

from cardlens import jobs
from cardlens.operators import answers, rules, settlements, trends, velocity
from cardlens.plans import dashboard

from tables import T0, auth, fraud, merchant, settlement, tables

HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)


def test_daily_volume_counts_each_status_and_skips_unknown_days(spark):
    auths = [
        auth("a", 1, amount="5.00"), auth("a", 1, amount="5.00"), auth("b", 1, amount="-2.00", status="approved"),
        auth("c", 1, amount="9.00", status="APPROVED "), auth("d", 1, status="Declined", time=T0 + DAY), auth("e", 1, time=None),
    ]
    rows = sorted(trends.merchant_daily_volume(tables(spark, auths=auths)).collect())
    assert [tuple(r)[1:] for r in rows] == [(T0.date(), 3, Decimal("3.00"), 0), (T0.date() + DAY, 1, Decimal("0.00"), 1)]


def test_cohorts_follow_customers_across_a_year_end(spark):
    dec, jan = dt.datetime(2024, 12, 31, 23), dt.datetime(2025, 1, 1)
    auths = [auth("a", 1, "x", time=dec), auth("b", 1, "y", time=dec), auth("c", 1, "z", time=dec), auth("d", 1, "x", time=jan), auth("e", 1, "new", time=jan)]
    rows = sorted(tuple(r)[1:] for r in trends.cohort_retention(tables(spark, auths=auths)).collect())
    assert rows == [
        (dt.date(2024, 12, 1), 0, 3, 3, Decimal("100.00")),
        (dt.date(2024, 12, 1), 1, 3, 1, Decimal("33.33")),
        (dt.date(2025, 1, 1), 0, 1, 1, Decimal("100.00")),
    ]


def test_period_changes(spark):
    start = dt.date(2025, 3, 3)
    auths = [
        auth("a", 1, amount="10.00", status="DECLINED"), auth("b", 1, amount="5.00"), auth("late", 1, amount="3.00", time=T0 + DAY),
        auth("c", 1, amount="8.00", time=T0 - DAY), auth("old", 1, time=T0 - 2 * DAY), auth("d", 2),
    ]
    t = tables(spark, [merchant(1), merchant(2), merchant(3)], auths, [fraud("f", "a", time=T0 + 90 * DAY)])
    got = {r[0]: tuple(r)[1:] for r in trends.period_over_period(t, start, start).collect()}
    assert got[1] == (2, 1, Decimal("15.00"), Decimal("8.00"), Decimal("87.50"), Decimal("-50.00"), Decimal("50.00"), Decimal("50.00"))
    assert got[2] == (1, 0, Decimal("10.00"), Decimal("0.00"), None, None, None, None)
    assert got[3] == (0, 0, Decimal("0.00"), Decimal("0.00"), None, None, None, None)


def test_settlement_lag_rounds_half_away_from_zero(spark):
    days = [T0.date() + n * DAY for n in (-1, 0, 4)]
    pays = [settlement("a", currency="usd", date=days[0]), settlement("b", date=days[1], status="completed")]
    pays += [settlement("b", currency=None, date=days[2]), settlement("b", currency="EUR", status="Failed"), settlement("unknown")]
    t = tables(spark, auths=[auth("a", 1), auth("b", 1)], settlements=pays + pays[:1])
    got = {r[1]: tuple(r)[2:] for r in settlements.settlement_lag(t).collect()}
    assert got == {"USD": (2, 2, Decimal("-0.50"), 0, 0, 0), None: (1, 1, Decimal("4.00"), 4, 1, 0), "EUR": (1, 0, None, None, 0, 1)}


def test_every_settlement_finding(spark):
    auths = [auth("ok", 1), auth("open", 1), auth("declined", 1, status=None), auth("twice", 1), auth("less", 1), auth("other money", 1)]
    pays = [settlement(a) for a in ("ok", "ok", "declined", "twice", "ghost")]
    pays += [settlement("open", status="FAILED"), settlement("twice", amount="1.00"), settlement("less", "9.50", "usd"), settlement("other money", "1.00", "EUR")]
    rows = settlements.settlement_reconciliation(tables(spark, auths=auths, settlements=pays)).collect()
    assert {(r.auth_id, r.finding): (r.complete_settlements, r.difference) for r in rows} == {
        ("open", "unsettled"): (0, None),
        ("declined", "not_approved"): (1, None),
        ("twice", "settled_again"): (2, None),
        ("less", "amount_differs"): (1, Decimal("-0.50")),
        ("ghost", "unknown_authorization"): (1, None),
    }


def test_velocity_windows_cross_clock_hours_and_end_before_the_hour(spark):
    start = dt.datetime(2025, 3, 3, 10, 50)
    auths = [auth(f"a{i}", 1, "x", time=start + i * HOUR / 4) for i in range(4)] + [auth("a4", 1, "x", time=start + HOUR)]
    blocked = [("b0", 1, "x", None, start), ("b1", 2, "x", None, start)]
    t = tables(spark, auths=auths, blocked=blocked)
    assert [tuple(r) for r in velocity.card_velocity_flags(t).collect()] == [(1, "x", 5, start, 1, Decimal("40.00"))]
    assert velocity.card_velocity_flags(t, 6).count() == 0


def test_answers_carry_the_merchants_own_figures(spark, data_root):
    folder = str(data_root / "sf0.001")
    rows = jobs.question_answers(spark, folder).collect()
    asked = {r.question_id: (r.merchant_id, r.intent) for r in jobs.question_intents(spark, folder).collect()}
    assert {r.question_id: (r.merchant_id, r.intent) for r in rows} == asked and len(rows) == len(asked)
    figures = {
        "fraud": {r.merchant_id: r.fraud_rate for r in jobs.health_scores(spark, folder).collect()},
        "retention": {r.merchant_id: r.repeat_rate for r in jobs.repeat_analysis(spark, folder).collect()},
        "category": {r.merchant_id: r.revenue for r in jobs.top_categories(spark, folder).where("rank = 1").collect()},
        "benchmark": {r.merchant_id: r.performance_gap for r in jobs.industry_benchmark(spark, folder).collect()},
        "segments": {r.merchant_id: r.share_pct for r in jobs.segment_shares(spark, folder).where("segment = 'High Spenders'").collect()},
        "general": {r.merchant_id: r.decline_rate for r in jobs.transaction_health(spark, folder).collect()},
    }
    for r in rows:
        if r.intent != "revenue":
            assert r.figure == figures[r.intent].get(r.merchant_id), r
        assert (r.answer == answers.NO_DATA) == (r.figure is None)
        assert r.figure is None or str(r.figure) in r.answer


def test_weekend_lift_averages_days(spark):
    # T0 is a Monday: 10 over five weekdays is 2 a day, 5 over two weekend days is 2.50.
    t = tables(spark, auths=[auth("a", 1), auth("b", 1, amount="5.00", time=T0 - DAY), auth("c", 2, time=T0 - DAY)])
    assert {r[0]: r[1] for r in answers.weekend_lift(t).collect()} == {1: Decimal("25.00"), 2: None}


def test_custom_dashboards_take_dates_and_thresholds(spark):
    auths = [auth("a", 1, status="DECLINED")] + [auth(f"b{i}", 1) for i in range(8)] + [auth("old", 1, status="DECLINED", time=T0 - 9 * DAY)]
    t = tables(spark, [merchant(1), merchant(2)], auths)
    day = T0.date()
    usual, strict = [
        {r.merchant_id: r for r in dashboard.merchant_dashboards_between(t, day, day, limits).collect()}
        for limits in (rules.DEFAULT, rules.Thresholds(decline=10))
    ]
    assert usual[1].transaction_health.decline_rate == Decimal("11.11")
    assert [a.title for a in usual[1].alerts] == ["Systems Normal"]
    assert [a.title for a in strict[1].alerts] == ["Decline Rate Surge"]
    assert usual[2] == strict[2] and usual[2].transaction_health is None
    preset = {r.merchant_id: r for r in dashboard.merchant_dashboards_in_period(t, "Today", day).collect()}
    assert preset == usual
