"""Win-back lists, lost sales, rankings, alert history, threshold previews, forecasts,
monthly reports and stream retention on small made-up tables, with expected values written by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardlens import jobs
from cardlens.functions.order_stats import running_totals
from cardlens.operators import alert_history, campaigns, forecast, ranking, rules
from cardlens.plans import reports
from cardlens.streaming import retention

from tables import T0, auth, fraud, merchant, settlement, tables

DAY = dt.timedelta(days=1)
MINUTE = dt.timedelta(minutes=1)


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_running_totals_span_partitions(spark, partitions):
    df = spark.range(500).select((F.col("id") % 2).alias("k"), F.col("id").alias("v"))
    rows = running_totals(df, ["k"], [F.col("v").desc()], F.col("v"), "total", partitions).collect()
    assert {(r.k, r.v): r.total for r in rows} == {(v % 2, v): sum(range(v, 500, 2)) for v in range(500)}


def test_win_back_lists_absent_customers_by_spend(spark):
    auths = [
        auth("a", 1, "x", "5.00"), auth("a", 1, "x", "5.00"), auth("b", 1, "x", "1.00", time=T0 + MINUTE),
        auth("c", 1, "x", "2.00", time=T0 + 3 * DAY), auth("d", 1, "x", "2.00", time=T0 + 5 * DAY),
        auth("e", 1, "silent", None), auth("f", 1, "back", time=T0 + 6 * DAY), auth("g", 1, "back"), auth("h", 1, "tie"),
        auth("i", 1, "later", time=T0 + 90 * DAY), auth("j", 1, None), auth("k", None, "x"), auth("l", 2, "timeless", time=None),
    ]
    rows = campaigns.win_back_customers(tables(spark, auths=auths), T0.date() + 35 * DAY).orderBy("position").collect()
    assert [tuple(r)[1:] for r in rows] == [
        ("tie", 1, T0.date(), 35, None, Decimal("10.00"), 1),
        ("x", 3, T0.date() + 5 * DAY, 30, Decimal("2.50"), Decimal("10.00"), 2),
        ("silent", 1, T0.date(), 35, None, None, 3),
    ]


def test_a_sale_lasts_as_long_as_tries_follow_within_the_hour(spark):
    def tries(card, *steps):
        return [auth(f"{card}{i}", 1, card, amount, status, T0 + m * MINUTE) for i, (m, status, amount) in enumerate(steps)]

    auths = tries("111111a", (0, "Declined", "9.00"), (60, "DECLINED", "7.00"), (120, "approved", "7.00"))
    auths += tries("111111b", (0, "DECLINED", "4.00"), (61, "APPROVED", "4.00"))
    auths += tries("111111c", (0, "APPROVED", "3.00"), (0, "DECLINED", None), (5, "DECLINED ", "99.00"))
    auths += tries("222222d", (0, "APPROVED", "3.00"))
    rows = sorted(campaigns.lost_sales(tables(spark, auths=auths + auths)).collect())
    assert [tuple(r) for r in rows] == [(1, "111111", 4, 3, 1, Decimal("4.00")), (1, "222222", 1, 0, 0, Decimal("0.00"))]


def test_equal_merchants_share_a_rank(spark):
    merchants = [merchant(i) for i in (1, 2, 3, 4)] + [merchant(5, mcc="7000"), merchant(6, mcc=None), merchant(7)]
    auths = [auth(f"a{i}", i, amount=a) for i, a in ((1, "5.00"), (2, "5.00"), (3, "9.00"), (4, None), (5, "1.00"), (6, "1.00"))]
    rows = ranking.industry_ranking(tables(spark, merchants, auths, [fraud("f", "a3")])).collect()
    got = {(r.measure, r.merchant_id): (r["rank"], r.peers, r.ahead_of_pct) for r in rows}
    assert {m: v for (measure, m), v in got.items() if measure == "ticket"} == {
        1: (2, 3, Decimal("0.00")), 2: (2, 3, Decimal("0.00")), 3: (1, 3, Decimal("100.00")), 5: (1, 1, None),
    }
    assert got["volume", 4] == (4, 4, Decimal("0.00")) and got["volume", 1] == (2, 4, Decimal("33.33"))
    assert got["fraud_rate", 3] == (4, 4, Decimal("0.00")) and got["fraud_rate", 1] == (1, 4, Decimal("33.33"))


def test_alert_runs_end_when_the_window_has_moved_on(spark):
    auths = [auth("a", 1, status="DECLINED"), auth("b", 1, time=T0 + DAY), auth("c", 1, status="declined", time=T0 + 60 * DAY), auth("z", 2, time=T0 + 61 * DAY)]
    rows = sorted(alert_history.alert_history(tables(spark, [merchant(1), merchant(2)], auths)).collect())
    day = T0.date()
    assert [tuple(r)[1:] for r in rows] == [
        ("Decline Rate Surge", day, day + 30 * DAY, Decimal("100.00"), day, False),
        ("Decline Rate Surge", day + 60 * DAY, day + 61 * DAY, Decimal("100.00"), day + 60 * DAY, True),
    ]
    # Even a threshold below zero gives no alert on days without authorizations.
    low = alert_history.alert_history(tables(spark, [merchant(1)], auths), rules.Thresholds(fraud=-1)).where("title like 'Fraud%'")
    assert sorted((r.start_date, r.end_date) for r in low.collect()) == [(day, day + 31 * DAY), (day + 60 * DAY, day + 61 * DAY)]


def test_preview_lists_only_what_changes(spark):
    auths = [auth("a", 1, status="DECLINED")] + [auth(f"b{i}", 1) for i in range(8)]
    t = tables(spark, [merchant(1), merchant(2)], auths)
    usual, strict = rules.DEFAULT, rules.Thresholds(decline=10)
    there = {tuple(r) for r in rules.threshold_preview(t, usual, strict).collect()}
    assert there == {(1, "alert", "Decline Rate Surge", "warning", "added"), (1, "alert", "Systems Normal", "info", "removed")}
    back = {tuple(r) for r in rules.threshold_preview(t, strict, usual).collect()}
    assert back == {(*r[:4], {"added": "removed", "removed": "added"}[r[4]]) for r in there}
    assert rules.threshold_preview(t, strict, strict).count() == 0


def test_preview_equals_the_two_rule_jobs(spark, data_root):
    folder = str(data_root / "odd")

    def entries(fraud, decline, repeat):
        alerts = jobs.merchant_alerts(spark, folder, fraud, decline).collect()
        advice = jobs.recommendations(spark, folder, repeat).collect()
        return {(r.merchant_id, "alert", r.title, r.type) for r in alerts} | {(r.merchant_id, "recommendation", r.type, r.priority) for r in advice}

    saved, new = entries(3, 15, 30), entries(5, 10, 50)
    got = jobs.threshold_preview(spark, folder).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == {(*e, "added") for e in new - saved} | {(*e, "removed") for e in saved - new}


def test_forecast_uses_only_the_past_and_beats_the_last_week(spark, data_root):
    folder, start = str(data_root / "sf0.1"), dt.date(2025, 12, 1)
    expected = {(r.merchant_id, r.day): r.expected_authorizations for r in jobs.sales_forecast(spark, folder).collect()}
    daily = {(r.merchant_id, r.day): r.authorizations for r in jobs.merchant_daily_volume(spark, folder).collect()}
    assert {m for m, _ in expected} == {m for m, day in daily if day < start}
    error = sum((e - daily.get(k, 0)) ** 2 for k, e in expected.items())
    last_week = sum((daily.get((m, start - (7 - (day - start).days % 7) * DAY), 0) - daily.get((m, day), 0)) ** 2 for m, day in expected)
    assert error <= 0.55 * last_week


def test_forecast_of_new_quiet_and_unpriced_merchants(spark):
    start = T0.date()
    auths = [auth("new", 1, time=T0 - DAY, amount="14.00"), auth("quiet", 2, time=T0 - 300 * DAY), auth("free", 3, None, None, time=T0 - DAY), auth("future", 4)]
    rows = forecast.sales_forecast(tables(spark, auths=auths), start, 7).collect()
    sums = {m: (sum(r[2] for r in rows if r[0] == m), sum(r[3] for r in rows if r[0] == m)) for m in {r[0] for r in rows}}
    assert sums == {1: (pytest.approx(1), pytest.approx(14)), 2: (0, 0), 3: (pytest.approx(1), 0)}


def test_monthly_reports(spark, tmp_path):
    april = dt.datetime(2025, 4, 1)
    auths = [
        auth("a", 1, "x", "5.00"), auth("b", 1, None, "2.00", "Declined"), auth("c", 1, "x", "7.00", time=april),
        auth("d", 1, "y", None, time=april), auth("e", 1, time=None),
    ]
    pays = [settlement("a", "5.00", "usd", fee="0.50"), settlement("a", "5.00", "usd", fee="0.50"), settlement("a", "1.00", None, fee=None, status="completed")]
    pays += [settlement("c", status="FAILED"), settlement("unknown")]
    t = tables(spark, auths=auths, frauds=[fraud("f", "a"), fraud("g", "a"), fraud("h", "b")], settlements=pays)
    df = reports.monthly_merchant_reports(t)
    march, later = [tuple(r)[1:] for r in df.orderBy("month").collect()]
    zero = Decimal("0.00")
    assert march == (
        dt.date(2025, 3, 1), 2, Decimal("5.00"), 1, 0, Decimal("5.00"),
        [("USD", Decimal("5.00"), Decimal("0.50"), Decimal("4.50")), (None, Decimal("1.00"), zero, Decimal("1.00"))],
    )
    assert later == (dt.date(2025, 4, 1), 2, Decimal("7.00"), 1, 1, zero, [])
    out = str(tmp_path / "reports")
    reports.write_by_month(df, out)
    reports.write_by_month(df.where("month < '2025-04-01'"), out)
    assert sorted(p.name for p in (tmp_path / "reports").glob("month=*")) == ["month=2025-03-01"]


def test_retention_counts_what_forgetting_frees_and_loses(spark):
    auths = [auth("a", 1), auth("a", 1), auth("b", 1, time=T0 - 2 * DAY), auth("c", None, time=None), auth("d", 1, time=T0 + DAY)]
    frauds = [fraud("f", "a", time=T0 + DAY), fraud("g", "b", time=T0 - DAY), fraud("h", "a", time=T0), fraud("i", "c"), fraud("j", "unknown"), fraud("k", "a", time=None)]
    rows = retention.stream_state_compaction(tables(spark, auths=auths, frauds=frauds), T0.date()).collect()
    assert {tuple(r) for r in rows} == {(-1, 1, 2, 3), (0, 1, 1, 2), (2, 1, 0, 0), (None, 1, None, None)}
