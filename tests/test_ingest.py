"""The ingest job writes clean and quarantine tables, reruns replace them, and
jobs over the clean tables skip de-duplication with the same results."""

from pyspark.sql import functions as F

from cardlens.operators import customers, health
from cardlens.sources.ingest import ingest_payment_tables, ingest_report
from cardlens.sources.tables import load_tables


def test_ingest_writes_and_reruns(spark, data_root, tmp_path):
    src = str(data_root / "odd")
    out = str(tmp_path / "ingest")
    first = {r.table_name: r for r in ingest_payment_tables(spark, src, out).collect()}
    again = {r.table_name: r for r in ingest_payment_tables(spark, src, out).collect()}
    assert first == again == {r.table_name: r for r in ingest_report(spark, src).collect()}
    for r in first.values():
        assert r.rows_written == r.rows_read - r.duplicates_dropped - r.quarantined
    q = spark.read.parquet(out + "/quarantine/authorization_transactions.parquet")
    assert q.count() == first["authorization_transactions"].quarantined
    assert q.where(F.col("merchant_id").isNotNull() | (F.col("reason") != "missing merchant_id")).count() == 0

    clean = load_tables(spark, out + "/clean", deduplicated=True)
    raw = load_tables(spark, src)
    plan = health.health_scores(clean)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" not in plan
    assert sorted(map(repr, health.health_scores(clean).collect())) == sorted(map(repr, health.health_scores(raw).collect()))
    assert sorted(map(repr, customers.customer_segments(clean).collect())) == sorted(
        map(repr, customers.customer_segments(raw).where(F.col("merchant_id").isNotNull()).collect())
    )


def test_clean_authorizations_prune_by_date(spark, data_root, tmp_path):
    from cardlens.operators import base, filters

    src = str(data_root / "sf0.01")
    out = str(tmp_path / "ingest")
    ingest_payment_tables(spark, src, out)
    clean = load_tables(spark, out + "/clean", deduplicated=True)
    raw = load_tables(spark, src)
    got = base.authorizations(clean.replace(auths=filters.between_dates(clean.auths, "2025-06-01", "2025-06-30")))
    want = base.authorizations(raw.replace(auths=filters.between_dates(raw.auths, "2025-06-01", "2025-06-30")))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(transaction_month" in plan
    keep = [c for c in want.columns]
    assert sorted(map(repr, got.select(*keep).collect())) == sorted(
        map(repr, want.where(F.col("merchant_id").isNotNull()).collect())
    )
