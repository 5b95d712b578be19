"""Tables on any file system, in either layout, and changed between runs."""

import pyarrow.parquet as pq
import tables as made

from cardlens import jobs
from cardlens.operators import customers
from cardlens.sources.tables import load_tables


def test_jobs_read_uris_and_tables_stored_as_folders(spark, data_root, tmp_path):
    plain = str(data_root / "sf0.001")
    for name in ("merchants", "authorization_transactions", "fraud_events", "settlement_transactions", "assistant_questions"):
        spark.read.parquet(f"{plain}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.settlement_status, jobs.question_intents, jobs.merchant_alerts_stream):
        want = sorted(map(str, job(spark, plain).collect()))
        assert sorted(map(str, job(spark, f"file://{tmp_path}").collect())) == want


def test_results_follow_changed_files(spark, data_root, tmp_path):
    for name in ("merchants", "authorization_transactions", "fraud_events"):
        pq.write_table(pq.read_table(data_root / "sf0.001" / f"{name}.parquet"), tmp_path / f"{name}.parquet")
    jobs.risk_summary(spark, str(tmp_path)).collect()
    few = pq.read_table(tmp_path / "authorization_transactions.parquet").slice(0, 500)
    pq.write_table(few, tmp_path / "authorization_transactions.parquet")
    changed = load_tables(spark, str(tmp_path)).auths
    spark.catalog.refreshByPath(str(tmp_path))
    assert changed.count() == 500
    again = sorted(map(str, jobs.risk_summary(spark, str(tmp_path)).collect()))
    fresh = tmp_path / "fresh"
    fresh.mkdir()
    for name in ("merchants", "authorization_transactions", "fraud_events"):
        pq.write_table(pq.read_table(tmp_path / f"{name}.parquet"), fresh / f"{name}.parquet")
    assert again == sorted(map(str, jobs.risk_summary(spark, str(fresh)).collect()))


def test_equal_means_are_not_above_each_other(spark):
    auths = [made.auth("a", 1, card="1", amount="0.10"), *[made.auth(f"b{i}", 1, card="2", amount="0.10") for i in range(3)]]
    t = made.tables(spark, merchants=[made.merchant(1)], auths=auths)
    assert {r["high_spender"] for r in customers.customer_segments(t).collect()} == {0}
