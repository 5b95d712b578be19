"""Figures added up from stored daily sums equal those taken from the authorizations."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cardlens.operators import health
from cardlens.plans import daily
from cardlens.sources.tables import load_tables
from tables import auth, fraud, merchant, tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def at(day, hour=12):
    return dt.datetime(2025, *day, hour)


SALES = [
    auth("a", 1, "c1", "10.00", "APPROVED", at((1, 31), 23)),
    auth("b", 1, "c1", "5.50", "declined", at((2, 1), 0)),
    auth("b", 1, "c1", "5.50", "declined", at((2, 1), 0)),
    auth("c", 1, "c2", None, "APPROVED", at((2, 1))),
    auth("d", 1, None, "1.00", None, None),
    auth("e", 2, None, None, "APPROVED", at((2, 7))),
    auth("f", None, "c9", "9.00", "APPROVED", at((2, 7))),
]


def test_activity_of_each_period(spark, tmp_path):
    t = tables(spark, [merchant(1), merchant(2), merchant(3)], SALES, [fraud("x", "a"), fraud("y", "a")])
    days = daily.store_days(t, str(tmp_path / "days"))
    found = {(r["merchant_id"], r["preset"]): (r["authorizations"], None if r["total_volume"] is None else float(r["total_volume"]), float(r["approval_rate"]), r["customers"]) for r in daily.activity_by_period(days, "2025-02-01").collect()}
    assert found == {
        (1, "Today"): (2, 5.5, 50.0, 2),
        **{(1, p): (3, 15.5, 66.67, 2) for p in ("7d", "30d", "90d", "YTD")},
        (1, "All Time"): (4, 16.5, 50.0, 2),
        (2, "All Time"): (1, 0.0, 100.0, 0),
    }
    assert rows(daily.customers_between(days, "2025-02-01", "2025-02-07")) == [(1, 2), (2, 0)]
    assert rows(daily.customers_between(days, end="2025-01-31")) == [(1, 1)]


@pytest.mark.parametrize("as_of", ["2025-12-31", "2024-03-01"])
def test_health_from_daily_sums(spark, data_root, as_of, tmp_path):
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    days = daily.store_days(t, str(tmp_path / "days"))
    assert rows(health.health_by_period(t, as_of, days)) == rows(health.health_by_period(t, as_of))
    assert rows(health.transaction_health_by_period(t, as_of, days)) == rows(health.transaction_health_by_period(t, as_of))


def test_merged_sketches_stay_near_the_exact_number(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.01"))
    # A made-up busy merchant, whose 40,000 cards each return on three days.
    visits = spark.range(120_000).selectExpr(
        "'busy-' || id as auth_id", "-1L as merchant_id", "'card-' || id % 40000 as card_number_masked", "'5411' as mcc", "cast(1 as decimal(18,2)) as amount",
        "'APPROVED' as auth_status", "timestamp_ntz'2024-07-01' + make_dt_interval(cast(id % 97 as int)) as transaction_time",
    )
    t = t.replace(auths=t.auths.unionByName(visits))
    counted = daily.customers_between(daily.daily_sums(t), "2024-06-01", "2025-05-31")
    exactly = t.auths.where("merchant_id is not null and transaction_time >= '2024-06-01' and transaction_time < '2025-06-01'").groupBy("merchant_id").agg(F.countDistinct("card_number_masked").alias("cards"))
    both = counted.join(exactly, "merchant_id", "full").collect()
    assert len(both) > 100 and max(r["cards"] for r in both) == 40_000
    assert all(abs(r["customers"] - r["cards"]) <= max(0.05 * r["cards"], 1) for r in both)


def test_refresh_renews_only_months_with_new_rows(spark, tmp_path):
    folder = str(tmp_path / "days")
    before = tables(spark, [merchant(1), merchant(2)], SALES, [])
    daily.store_days(before, folder)
    january = {p.name for p in (tmp_path / "days" / "transaction_month=2025-01-01").iterdir()}
    new = tables(spark, [], [auth("g", 2, "c3", "2.00", "APPROVED", at((3, 1))), auth("h", 1, "c3", "2.00", "APPROVED", None)], [fraud("x", "c")])
    after = before.replace(auths=before.auths.union(new.auths), frauds=new.frauds)
    for _ in range(2):
        renewed = daily.refresh_days(after, folder, new.auths, new.frauds)
        columns = ["merchant_id", "day", "n", "approved", "declined", "flagged", "volume"]
        assert rows(renewed.select(columns)) == rows(daily.daily_sums(after).select(columns))
    assert {p.name for p in (tmp_path / "days" / "transaction_month=2025-01-01").iterdir()} == january


def test_no_rows(spark, tmp_path):
    t = tables(spark)
    days = daily.store_days(t, str(tmp_path / "days"))
    assert days.count() == daily.activity_by_period(days, "2025-01-01").count() == 0
    assert daily.refresh_days(t, str(tmp_path / "days"), t.auths, t.frauds).count() == 0
