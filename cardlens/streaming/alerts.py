"""Keeping alerts, notifications and fraud-alert lists current while
authorizations and fraud events arrive as append-only streams.

Matching is keyed streaming state, not a scan of stored history, so the work
per micro-batch grows with the batch, not with everything seen before. One
aggregation by ``auth_id`` remembers for every id its merchant and the
micro-batches in which its authorization and its first fraud event came. Each id
is looked up and stored once per micro-batch, and its row tells

* whether the authorization is new: a re-delivered copy, also in a later batch,
  finds it known;
* whether it is flagged for the first time, whichever side arrived first and
  however late;
* the merchant of the events that name it.

``dropDuplicates("fraud_id")`` keeps each fraud event once. Ids and events are
tagged and unioned into one ``foreachBatch`` that folds them into small tables
under ``state_dir``, each written to one of a few slots that the micro-batches
use in turn:

``totals``   cumulative per-merchant counts after that batch
``types``    cumulative per-(merchant, fraud type) event counts and risk sums
``top``      cumulative top five high-risk events per merchant
``waiting``  fraud events whose authorization has not arrived
``<output>`` the result snapshot after that batch

Batch ``k`` reads what batch ``k - 1`` wrote and overwrites its own slot,
so a replayed batch (which Spark recomputes from the same offsets and state
version) rewrites the same rows, and the slots hold the last few batches
however often the stream is restarted.  The streaming state lives in the query's
checkpoint; the RocksDB state store is selected when the session has not
chosen one, so state larger than memory spills to local disk and is
checkpointed incrementally.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardlens.functions import exact
from cardlens.functions.lineage import full_path, is_folder, path_exists, work_folder
from cardlens.operators import base, fraud, rules
from cardlens.sources.schemas import AUTHORIZATIONS, FRAUD_EVENTS
from cardlens.sources.tables import PaymentTables

OUTPUTS = ("merchant_alerts", "notifications", "fraud_alerts")
# Part of the state folder's key: a job never resumes from state of another layout.
STATE_LAYOUT = "keyed-ids-3"
EVENT_COLUMNS = ["auth_id", "fraud_id", "fraud_type", "risk_score", "fraud_reason", "detected_time"]
STATUSES = ("declined", "approved")
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Counting the stored keys would cost another look-up for each of them.
COUNT_KEYS_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

TOTALS_SCHEMA = "merchant_id bigint, n bigint, approved bigint, declined bigint, flagged bigint"
TYPES_SCHEMA = "merchant_id bigint, fraud_type string, fraud_txns bigint, risk_sum bigint, risk_n bigint"
TOP_SCHEMA = (
    "merchant_id bigint, fraud_id string, fraud_type string, risk_score int, fraud_reason string, detected_time timestamp_ntz"
)
WAITING_SCHEMA = f"auth_id string, {TOP_SCHEMA.removeprefix('merchant_id bigint, ')}"


def changes(auths: DataFrame, frauds: DataFrame) -> DataFrame:
    """Change rows of a micro-batch: an ``id`` row for every authorization id that
    an authorization or a fraud event named, and an ``event`` row for every new event.

    ``is_new`` marks an authorization seen for the first time and ``is_flagged`` its
    first match with an event. ``auth_id`` is set where the authorization and an
    event are known. Works on streaming and on static DataFrames alike.
    """
    # The same for all rows of a micro-batch, also when it is replayed.
    now = F.current_timestamp()
    status = F.lower("auth_status")
    code = F.when(status == STATUSES[0], 1).when(status == STATUSES[1], 2)
    sold = auths.select("auth_id", "merchant_id", code.alias("status"), now.alias("arrived"), now.alias("touched"))
    named = frauds.where(F.col("auth_id").isNotNull()).select("auth_id", now.alias("suspected"), now.alias("touched"))
    ids = (
        sold.unionByName(named, allowMissingColumns=True)
        .groupBy("auth_id")
        .agg(
            F.max("merchant_id").alias("merchant_id"),
            F.max("status").alias("status"),
            F.min("arrived").alias("arrived"),
            F.min("suspected").alias("suspected"),
            F.max("touched").alias("touched"),
        )
    )
    both = F.col("arrived").isNotNull() & F.col("suspected").isNotNull()
    seen = ids.select(
        F.lit("id").alias("_kind"),
        F.when(both, F.col("auth_id")).alias("auth_id"),
        "merchant_id",
        F.get(F.array(*map(F.lit, STATUSES)), F.col("status") - 1).alias("auth_status"),
        F.coalesce(F.col("arrived") == F.col("touched"), F.lit(False)).alias("is_new"),
        (both & (F.greatest("arrived", "suspected") == F.col("touched"))).alias("is_flagged"),
    )
    events = frauds.select(*EVENT_COLUMNS).dropDuplicates(["fraud_id"]).withColumn("_kind", F.lit("event"))
    return seen.unionByName(events, allowMissingColumns=True)


def counted(rows: DataFrame) -> DataFrame:
    """Change rows with ``times``, how often each occurs. Only ids with an event are needed
    one by one, so the other authorizations of a merchant become a few rows."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("times"))


# Slots that the micro-batches write in turn. Only the last batch can be replayed, and
# it needs the one before it; the third keeps a snapshot readable while it is replaced.
KEPT_BATCHES = 3


def _with_batch(schema) -> T.StructType:
    st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    return T.StructType([*st.fields, T.StructField("batch_id", T.LongType()), T.StructField("slot", T.IntegerType())])


def stored_batches(spark: SparkSession, path: str) -> list[int]:
    """Ids of the micro-batches whose rows are stored at ``path``, at most one per slot."""
    if not path_exists(spark, path):
        return []
    return [r.batch_id for r in spark.read.schema(_with_batch("")).parquet(path).select("batch_id").distinct().collect()]


def _written(spark: SparkSession, path: str, schema, batch_id: int) -> DataFrame:
    """The rows that batch ``batch_id`` wrote to ``path``; none if it wrote nothing."""
    if not path_exists(spark, path):
        # Made by Spark alone: an empty list would start Python workers in every first micro-batch.
        nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in _with_batch(schema)]
        return spark.range(0).select(*nothing).drop("batch_id", "slot")
    stored = spark.read.schema(_with_batch(schema)).parquet(path)
    own = (F.col("slot") == batch_id % KEPT_BATCHES) & (F.col("batch_id") == batch_id)
    return stored.where(own).drop("batch_id", "slot")


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumns({"batch_id": F.lit(batch_id).cast("long"), "slot": F.lit(batch_id % KEPT_BATCHES)})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("slot")
        .parquet(path)
    )


def process_batch(
    batch: DataFrame,
    batch_id: int,
    merchants: DataFrame,
    state_dir: str,
    thresholds: rules.Thresholds = rules.DEFAULT,
) -> None:
    """Fold one micro-batch of change rows (see :func:`changes`) into the
    merchant-grain state and write the snapshots."""
    spark = batch.sparkSession
    p = {name: os.path.join(state_dir, name) for name in ("totals", "types", "top", "waiting", *OUTPUTS)}
    # The batch feeds several writes; persisting it runs the keyed streaming
    # operators once per micro-batch instead of once per write.
    batch = counted(batch).persist()
    try:
        _fold(spark, batch, batch_id, merchants, p, thresholds)
    finally:
        batch.unpersist()


def _fold(spark: SparkSession, batch: DataFrame, batch_id: int, merchants: DataFrame, p: dict, thresholds) -> None:
    ids, events = batch.where(F.col("_kind") == "id"), batch.where(F.col("_kind") == "event")
    # Events wait until their authorization arrives, which its id row then tells.
    open_events = _written(spark, p["waiting"], WAITING_SCHEMA, batch_id - 1).unionByName(
        events.where(F.col("auth_id").isNotNull()).select(*EVENT_COLUMNS)
    )
    known = ids.where(F.col("auth_id").isNotNull()).select("auth_id", "merchant_id")
    matches = open_events.join(known, "auth_id")
    _write(open_events.join(known, "auth_id", "left_anti"), p["waiting"], batch_id)

    measures = {
        "n": F.col("is_new"),
        "approved": F.col("is_new") & base.status_is("approved"),
        "declined": F.col("is_new") & base.status_is("declined"),
        "flagged": F.col("is_flagged"),
    }
    delta = (
        ids.where(F.col("merchant_id").isNotNull() & (F.col("is_new") | F.col("is_flagged")))
        .groupBy("merchant_id")
        .agg(*[F.sum(F.when(which, F.col("times")).otherwise(0)).alias(name) for name, which in measures.items()])
    )
    totals = (
        _written(spark, p["totals"], TOTALS_SCHEMA, batch_id - 1)
        .unionByName(delta)
        .groupBy("merchant_id")
        .agg(*[F.sum(c).cast("long").alias(c) for c in ("n", "approved", "declined", "flagged")])
    )
    type_delta = (
        matches.where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id", "fraud_type")
        .agg(
            F.count("*").alias("fraud_txns"),
            F.sum("risk_score").cast("long").alias("risk_sum"),
            F.count("risk_score").alias("risk_n"),
        )
    )
    types = (
        _written(spark, p["types"], TYPES_SCHEMA, batch_id - 1)
        .unionByName(type_delta)
        .groupBy("merchant_id", "fraud_type")
        .agg(*[F.sum(c).cast("long").alias(c) for c in ("fraud_txns", "risk_sum", "risk_n")])
    )
    top = fraud.top_alerts(
        _written(spark, p["top"], TOP_SCHEMA, batch_id - 1).unionByName(
            matches.select("merchant_id", "fraud_id", "fraud_type", "risk_score", "fraud_reason", "detected_time")
        )
    ).drop("rn")
    _write(totals, p["totals"], batch_id)
    _write(types, p["types"], batch_id)
    _write(top, p["top"], batch_id)

    totals = _written(spark, p["totals"], TOTALS_SCHEMA, batch_id)
    types = _written(spark, p["types"], TYPES_SCHEMA, batch_id)
    top = _written(spark, p["top"], TOP_SCHEMA, batch_id)
    for name, df in snapshots(merchants, totals, types, top, thresholds).items():
        _write(df, p[name], batch_id)


def snapshots(
    merchants: DataFrame, totals: DataFrame, types: DataFrame, top: DataFrame, thresholds: rules.Thresholds = rules.DEFAULT
) -> dict[str, DataFrame]:
    """Alerts, notifications and fraud-alert lists from the cumulative state."""
    hs = merchants.select("merchant_id").join(totals, "merchant_id", "left").select(
        "merchant_id", *exact.health_columns(F.col("n"), F.col("approved"), F.col("flagged"))
    )
    txn = totals.where(F.col("n") > 0).select(
        "merchant_id",
        exact.rate(F.col("approved"), F.col("n")).alias("approval_rate"),
        exact.rate(F.col("declined"), F.col("n")).alias("decline_rate"),
    )
    t = PaymentTables(merchants=merchants, auths=merchants, frauds=merchants)
    alerts = rules.merchant_alerts(t, thresholds, rules.Figures(health=hs, txn_health=txn))
    monitor = types.select(
        "merchant_id",
        "fraud_type",
        "fraud_txns",
        (F.col("risk_sum").cast("double") / F.col("risk_n")).alias("avg_risk_score"),
    )
    ranked = fraud.top_alerts(top)
    return {
        "merchant_alerts": alerts,
        "notifications": rules.notifications_from(alerts, monitor),
        "fraud_alerts": fraud.alert_lists(merchants, ranked),
    }


def latest_snapshot(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """The most recent snapshot of ``name`` (one of ``merchant_alerts``, ``notifications``, ``fraud_alerts``)."""
    path = os.path.join(state_dir, name)
    last = max(stored_batches(spark, path))
    return spark.read.parquet(path).where(F.col("batch_id") == last).drop("batch_id", "slot")


def current_result(
    spark: SparkSession, state_dir: str, merchants: DataFrame, name: str, thresholds: rules.Thresholds = rules.DEFAULT
) -> DataFrame:
    """``name`` from the stored state and today's ``merchants``, also those added since the last micro-batch."""
    stored = {"totals": TOTALS_SCHEMA, "types": TYPES_SCHEMA, "top": TOP_SCHEMA}
    last = max(stored_batches(spark, os.path.join(state_dir, OUTPUTS[0])), default=0)
    state = [_written(spark, os.path.join(state_dir, k), schema, last) for k, schema in stored.items()]
    return snapshots(merchants, *state, thresholds)[name]


def source_streams(spark: SparkSession, auth_path: str, fraud_path: str, max_files: int | None = None):
    """Authorization and fraud file streams read with their declared schemas."""

    def reader(schema):
        r = spark.readStream.schema(schema)
        if max_files:
            r = r.option("maxFilesPerTrigger", max_files)
        return r

    return reader(AUTHORIZATIONS).parquet(auth_path), reader(FRAUD_EVENTS).parquet(fraud_path)


def start_alert_stream(
    spark: SparkSession,
    auth_path: str,
    fraud_path: str,
    merchants: DataFrame,
    state_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    thresholds: rules.Thresholds = rules.DEFAULT,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start the stream; by default it triggers every 60 seconds.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}`` to process what is there and stop).
    """
    if spark.conf.get(STATE_STORE_CONF, None) in (None, ""):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
        spark.conf.set(COUNT_KEYS_CONF, "false")
    stream = changes(*source_streams(spark, auth_path, fraud_path, max_files))
    return (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, merchants, state_dir, thresholds))
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "60 seconds"}))
        .start()
    )


def run_to_completion(
    spark: SparkSession,
    auth_path: str,
    fraud_path: str,
    merchants: DataFrame,
    state_dir: str,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Process everything available now (resuming from ``checkpoint``) and stop."""
    q = start_alert_stream(
        spark, auth_path, fraud_path, merchants, state_dir, checkpoint, {"availableNow": True}, max_files=max_files
    )
    q.awaitTermination()


def table_files(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Stream source path for a table: its folder of files, or its single Parquet file.

    File streams need a folder or a glob, so a single ``<name>.parquet`` file
    is addressed by a glob that matches just that file (and any later files
    named ``<name>.parquet*`` that land beside it).
    """
    stored = os.path.join(tables_dir, f"{name}.parquet")
    if is_folder(spark, stored):
        return stored
    return stored + "*" if path_exists(spark, stored) else os.path.join(tables_dir, name)


def stream_job(spark: SparkSession, tables_dir: str, output: str, thresholds: rules.Thresholds = rules.DEFAULT) -> DataFrame:
    """Run the alert stream over the tables in ``tables_dir`` until caught up and return ``output`` for today's merchants."""
    from cardlens.sources.tables import read_table

    folder = work_folder(spark, "alert_stream", f"{full_path(spark, tables_dir)}|{STATE_LAYOUT}")
    merchants = read_table(spark, tables_dir, "merchants")
    q = start_alert_stream(
        spark,
        table_files(spark, tables_dir, "authorization_transactions"),
        table_files(spark, tables_dir, "fraud_events"),
        merchants,
        os.path.join(folder, "state"),
        os.path.join(folder, "checkpoint"),
        {"availableNow": True},
        thresholds,
    )
    q.awaitTermination()
    return current_result(spark, os.path.join(folder, "state"), merchants, output, thresholds)
