"""A refreshed dashboard store equals dashboards built anew from all rows seen so far."""

import datetime as dt
import os
import random

import pytest

from cardlens.operators.filters import between_dates
from cardlens.plans import dashboard, refresh
from cardlens.sources.tables import PaymentTables, load_tables

MERCHANTS = "merchant_id long, merchant_name string, mcc string, mcc_description string, merchant_category string, avg_ticket_size decimal(18,2), risk_level string"
AUTHS = "auth_id string, merchant_id long, card_number_masked string, mcc string, amount decimal(18,2), auth_status string, transaction_time timestamp_ntz"
FRAUDS = "fraud_id string, auth_id string, fraud_type string, risk_score int, fraud_reason string, detected_time timestamp_ntz"


def rows(df):
    return {r["merchant_id"]: r.asDict(recursive=True) for r in df.collect()}


def payments(spark, merchants, auths, frauds):
    from decimal import Decimal

    def money(x):
        return None if x is None else Decimal(x)

    return PaymentTables(
        merchants=spark.createDataFrame([(i, f"M{i}", mcc, text, None, None, None) for i, mcc, text in merchants], MERCHANTS),
        auths=spark.createDataFrame([(a, m, card, mcc, money(x), status, hour and dt.datetime(2025, 1, 1, hour)) for a, m, card, mcc, x, status, hour in auths], AUTHS),
        frauds=spark.createDataFrame([(f, a, kind, score, None, None) for f, a, kind, score in frauds], FRAUDS),
    )


@pytest.fixture
def store(spark, tmp_path):
    return refresh.DashboardStore(spark, str(tmp_path / "store"))


SHOPS = [(1, "10", "Food"), (2, "10", "Food"), (3, "20", "Fuel"), (4, None, None)]
SALES = [
    ("a", 1, "c1", "10", "10.00", "APPROVED", 9), ("b", 1, "c1", "10", "30.00", "declined", 9), ("c", 1, None, "20", None, "APPROVED", None),
    ("d", 2, "c1", "10", "50.00", "Approved", 8), ("e", 3, "c2", "30", "7.00", "APPROVED", 7),
]


def test_new_rows_reach_only_what_they_change(spark, store):
    first = payments(spark, SHOPS, SALES, [("f1", "a", "theft", 90), ("f2", "z", "theft", 50)])
    before = rows(store.initialize(first.merchants, first.auths, first.frauds))
    # A sale of merchant 2 that an earlier event names, one delivered again, and a late event of merchant 1.
    more = payments(spark, SHOPS, [("z", 2, "c3", "10", "110.00", "APPROVED", 8), SALES[0]], [("f3", "b", None, 10), ("f1", "a", "theft", 90)])
    after = rows(store.refresh(more.merchants, more.auths, more.frauds))
    assert after[1]["benchmarks"]["industry_ticket"] == 50 and before[1]["benchmarks"]["industry_ticket"] == 30
    assert float(after[1]["health_score"]["fraud_rate"]) == 66.67
    assert [(h["hour"], h["transaction_count"]) for h in after[2]["peak_hours"]] == [(8, 2)]
    assert float(after[2]["pricing_signal"]["price_variance"]) == 42.43
    assert [(f["fraud_type"], f["fraud_txns"]) for f in after[2]["fraud_monitor"]] == [(None, 0), ("theft", 1)]
    assert (after[3], after[4]) == (before[3], before[4])
    everything = payments(spark, SHOPS, [*SALES, ("z", 2, "c3", "10", "110.00", "APPROVED", 8)], [("f1", "a", "theft", 90), ("f2", "z", "theft", 50), ("f3", "b", None, 10)])
    assert after == rows(dashboard.merchant_dashboards(everything))


def test_first_version_is_stored_as_delivered_and_counts_copies_once(spark, store):
    first = payments(spark, SHOPS, [*SALES, SALES[0], SALES[0]], [])
    store.initialize(first.merchants, first.auths, first.frauds)
    assert store._read("auths", store.versions()).count() == len(SALES) + 2
    more = payments(spark, SHOPS, [SALES[0]], [("f1", "a", "theft", 90)])
    after = rows(store.refresh(more.merchants, more.auths, more.frauds))
    assert after == rows(dashboard.merchant_dashboards(payments(spark, SHOPS, SALES, [("f1", "a", "theft", 90)])))


def test_another_industry_figure_renews_the_comparison(spark, store):
    first = payments(spark, SHOPS, SALES, [])
    store.initialize(first.merchants, first.auths, first.frauds)
    more = payments(spark, SHOPS, [("x", 3, "c9", "10", "900.00", "APPROVED", 7)], [])
    after = rows(store.refresh(more.merchants, more.auths, more.frauds))
    assert after[2]["benchmarks"]["performance_gap"] == after[2]["benchmarks"]["merchant_ticket"] - after[2]["benchmarks"]["industry_ticket"]
    assert after == rows(dashboard.merchant_dashboards(payments(spark, SHOPS, [*SALES, ("x", 3, "c9", "10", "900.00", "APPROVED", 7)], [])))


def test_changed_merchants_are_followed(spark, store):
    first = payments(spark, SHOPS, SALES, [])
    store.initialize(first.merchants, first.auths, first.frauds)
    shops = [(1, "10", "Meals"), (2, "20", "Fuel"), (5, "10", "Meals")]
    now = payments(spark, shops, [], [])
    after = rows(store.refresh(now.merchants, now.auths, now.frauds))
    assert after.keys() == {1, 2, 5} and after[1]["category_insights"][1]["category"] == "Meals"
    assert after == rows(dashboard.merchant_dashboards(payments(spark, shops, SALES, [])))


def test_many_batches_equal_a_rebuild(spark, store, data_root, monkeypatch):
    monkeypatch.setattr(refresh, "FOLD_AFTER", 2)
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    t = t.replace(auths=between_dates(t.auths, "2025-06-01", "2025-12-31"))
    auths, frauds = t.auths.toPandas().drop_duplicates("auth_id"), t.frauds.toPandas()
    r = random.Random(8)
    part_a, part_f = [r.randrange(4) for _ in range(len(auths))], [r.randrange(4) for _ in range(len(frauds))]
    a = [t.auths.join(spark.createDataFrame([(x,) for x, p in zip(auths["auth_id"], part_a, strict=True) if p == i], "auth_id string"), "auth_id", "left_semi") for i in range(4)]
    f = [t.frauds.join(spark.createDataFrame([(x,) for x, p in zip(frauds["fraud_id"], part_f, strict=True) if p == i], "fraud_id string"), "fraud_id", "left_semi") for i in range(4)]
    for i in range(4):
        again = a[i] if i == 0 else a[i].unionByName(a[i - 1])
        after = store.refresh(t.merchants, again, f[i])
    assert rows(after) == rows(dashboard.merchant_dashboards(t))
    versions = store.versions()
    assert rows(store.refresh(t.merchants, a[1], f[2])) == rows(after) and store.versions() == versions
