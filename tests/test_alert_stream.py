"""The alert stream ends equal to the batch jobs, across many micro-batches,
a restart, fraud events that arrive before their authorization and
authorizations re-delivered in a later batch."""

import os

from pyspark.sql import functions as F

from cardlens.operators import fraud, rules
from cardlens.sources.tables import load_tables
from cardlens.streaming import alerts as stream


def _land(df, folder, pieces, order_col):
    """Write ``df`` as ``pieces`` files in arrival order, one file per piece."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    for i in range(1, pieces + 1):
        ranked.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(os.path.join(folder, f"part{i:02d}"))


def _flatten(folder):
    """Move each piece's data file to the landing folder root so the stream sees files in order."""
    for d in sorted(os.listdir(folder)):
        sub = os.path.join(folder, d)
        for f in os.listdir(sub):
            if f.endswith(".parquet"):
                os.rename(os.path.join(sub, f), os.path.join(folder, f"{d}.parquet"))


def _same(a, b):
    cols = b.columns
    return sorted(map(repr, a.select(*cols).collect())) == sorted(map(repr, b.collect()))


def test_stream_matches_batch_after_restart(spark, data_root, tmp_path):
    t = load_tables(spark, str(data_root / "sf0.001"))
    auth_dir, fraud_dir = str(tmp_path / "auths"), str(tmp_path / "frauds")
    # Re-deliver some authorizations in the last piece, and land fraud events
    # before most authorizations (fraud pieces are few and come first).
    redelivered = t.auths.where(F.col("merchant_id") % 3 == 0).limit(50).withColumn("_late", F.lit(1))
    auths = t.auths.withColumn("_late", F.lit(0)).unionByName(redelivered)
    _land(auths, auth_dir, 4, F.struct("_late", "transaction_time", "auth_id"))
    _land(t.frauds, fraud_dir, 2, F.col("fraud_id"))
    for d in (auth_dir, fraud_dir):
        _flatten(d)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    # First run stops after two micro-batches; the second resumes from the checkpoint.
    q = stream.start_alert_stream(spark, auth_dir, fraud_dir, t.merchants, state, ckpt, {"availableNow": True}, max_files=1)
    q.awaitTermination()
    batches_first = q.lastProgress["batchId"] + 1
    stream.run_to_completion(spark, auth_dir, fraud_dir, t.merchants, state, ckpt, max_files=2)
    assert batches_first >= 4
    assert len(stream.stored_batches(spark, os.path.join(state, "notifications"))) == stream.KEPT_BATCHES
    got_n = stream.latest_snapshot(spark, state, "notifications")
    got_a = stream.latest_snapshot(spark, state, "merchant_alerts")
    got_f = stream.latest_snapshot(spark, state, "fraud_alerts")
    assert _same(got_n, rules.notifications(t))
    assert _same(got_a, rules.merchant_alerts(t))
    assert _same(got_f, fraud.fraud_alerts(t))
    # A merchant without any event, added after the last micro-batch, appears at once.
    newcomer = t.merchants.limit(1).withColumn("merchant_id", F.lit(-5).cast("long"))
    more = t.replace(merchants=t.merchants.unionByName(newcomer))
    assert _same(stream.current_result(spark, state, more.merchants, "merchant_alerts"), rules.merchant_alerts(more))


def test_each_id_is_stored_once(spark, data_root, tmp_path):
    folder = data_root / "sf0.001"
    t = load_tables(spark, str(folder))
    paths = [stream.table_files(spark, str(folder), name) for name in ("authorization_transactions", "fraud_events")]
    q = stream.start_alert_stream(spark, *paths, t.merchants, str(tmp_path / "state"), str(tmp_path / "ckpt"), {"availableNow": True})
    q.awaitTermination()
    updated = [op["numRowsUpdated"] for op in q.lastProgress["stateOperators"]]
    ids = t.auths.select("auth_id").union(t.frauds.where("auth_id is not null").select("auth_id")).distinct().count()
    assert sorted(updated) == sorted([ids, t.frauds.count()])


def test_replayed_batch_changes_nothing(spark, data_root, tmp_path):
    t = load_tables(spark, str(data_root / "sf0.001"))
    state = str(tmp_path / "state")
    # The change rows a micro-batch would carry, computed on the static tables.
    static = stream.changes(t.auths, t.frauds)
    stream.process_batch(static, 0, t.merchants, state)
    first = sorted(map(repr, stream.latest_snapshot(spark, state, "notifications").collect()))
    stream.process_batch(static, 0, t.merchants, state)
    again = sorted(map(repr, stream.latest_snapshot(spark, state, "notifications").collect()))
    assert first == again
    assert _same(stream.latest_snapshot(spark, state, "notifications"), rules.notifications(t))
    assert _same(stream.latest_snapshot(spark, state, "fraud_alerts"), fraud.fraud_alerts(t))


def test_a_batch_keeps_few_rows_of_authorizations_without_events(spark, data_root):
    t = load_tables(spark, str(data_root / "sf0.001"))
    changes = stream.changes(t.auths, t.frauds)
    kept = stream.counted(changes)
    plain = "_kind = 'id' and auth_id is null"
    assert kept.where(plain).count() <= 12 * t.auths.select("merchant_id").distinct().count()
    assert kept.agg(F.sum("times")).first()[0] == changes.count()


def test_first_batch_starts_from_empty_tables_without_python(spark, tmp_path):
    none = stream._written(spark, str(tmp_path / "missing"), stream.TOP_SCHEMA, -1)
    assert none.dtypes == spark.createDataFrame([], stream.TOP_SCHEMA).dtypes
    assert none.count() == 0
    assert "RDD" not in none._jdf.queryExecution().toString()
