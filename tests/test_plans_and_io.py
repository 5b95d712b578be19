"""Plan shape (pushdown, no Python, one fact shuffle) and the JSON export round trip."""

import datetime as dt
import json
import os

from cardlens import jobs
from cardlens.plans import dashboard
from cardlens.sources.tables import load_tables


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filters_reach_the_scan(spark, data_root):
    df = jobs.authorizations_between_dates(spark, str(data_root / "sf0.01"))
    plan = df._jdf.queryExecution().optimizedPlan().toString() + plan_of(df)
    assert "PushedFilters: [IsNotNull(transaction_time), GreaterThanOrEqual(transaction_time" in plan


def test_health_scores_reads_three_columns_and_shuffles_the_fact_table_once(spark, data_root):
    df = jobs.health_scores(spark, str(data_root / "sf0.01"))
    plan = plan_of(df)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<auth_id:string,merchant_id:bigint,auth_status:string>" in plan
    assert plan.count("authorization_transactions.parquet") == 1
    # one exchange on auth_id for the authorizations, one for the (small) fraud side
    assert plan.count("hashpartitioning(auth_id") == 2


def test_no_python_in_any_batch_job(spark, data_root):
    tables = str(data_root / "sf0.001")
    for name in ["merchant_dashboards", "agent_lookup_answers", "notifications", "customer_segments", "fraud_breakdown"]:
        plan = plan_of(getattr(jobs, name)(spark, tables))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name


def test_dashboard_json_round_trip(spark, data_root, tmp_path):
    t = load_tables(spark, str(data_root / "sf0.001"))
    df = dashboard.merchant_dashboards(t)
    out = str(tmp_path / "dash")
    dashboard.export_json(df, out)
    dashboard.export_json(df, out)  # a rerun replaces the folder
    back = spark.read.schema(df.schema).json(out)
    assert back.count() == df.count() == t.merchants.count()
    line = next(open(os.path.join(out, f)) for f in sorted(os.listdir(out)) if f.endswith(".json")).readline()
    doc = json.loads(line)
    assert set(doc) == {"merchant_id", *dashboard.SECTIONS}
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_selected_dashboards_equal_rows_of_full_build(spark, data_root):
    t = load_tables(spark, str(data_root / "sf0.01"))
    full = {r.merchant_id: repr(r) for r in dashboard.merchant_dashboards(t).collect()}
    ids = sorted(full)[:2] + [sorted(full)[-1], sorted(full)[0], 0, -4]
    picked = dashboard.merchant_dashboards(t, ids).collect()
    assert sorted(r.merchant_id for r in picked) == sorted(set(ids) & set(full))
    assert all(repr(r) == full[r.merchant_id] for r in picked)
    as_frame = spark.createDataFrame([(i,) for i in ids], "merchant_id long")
    assert sorted(map(repr, dashboard.merchant_dashboards(t, as_frame).collect())) == sorted(map(repr, picked))
    plan = dashboard.merchant_dashboards(t, ids)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(merchant_id" in plan or "In(merchant_id" in plan


def test_scale_settings_grow_with_input():
    from cardlens.session import scale_settings

    small, large = scale_settings(10 << 30), scale_settings(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert large["spark.sql.shuffle.partitions"] == "51200"
    assert scale_settings(2 << 40)["spark.sql.shuffle.partitions"] == "1024"
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_intermediates_are_removed_after_use(spark, data_root, tmp_path):
    import os as _os

    from cardlens.functions.lineage import drop_intermediates

    drop_intermediates(spark)
    out = str(tmp_path / "seg")
    jobs.customer_segments(spark, str(data_root / "sf0.001")).write.parquet(out)
    root = spark.sparkContext.getCheckpointDir().replace("file:", "")
    made = [p for p in _os.listdir(_os.path.join(root, "tables"))]
    assert made
    assert drop_intermediates(spark) >= 1
    assert len(_os.listdir(_os.path.join(root, "tables"))) < len(made)
    assert spark.read.parquet(out).count() > 0


def test_other_file_formats_load_with_declared_types(spark, data_root, tmp_path):
    from cardlens.operators import health
    from cardlens.sources.schemas import TABLES

    src = load_tables(spark, str(data_root / "sf0.001"))
    want = sorted(map(repr, health.health_scores(src).collect()))
    frames = {"merchants": src.merchants, "authorization_transactions": src.auths, "fraud_events": src.frauds}
    for fmt in ("orc", "json", "csv"):
        folder = tmp_path / fmt
        for name, df in frames.items():
            writer = df.write.mode("overwrite")
            if fmt == "csv":
                # keep trailing spaces: 'APPROVED ' is a different status
                writer = writer.options(header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
            writer.format(fmt).save(str(folder / f"{name}.{fmt}"))
        opts = {"header": "true"} if fmt == "csv" else None
        t = load_tables(spark, str(folder), fmt=fmt, options=opts)
        assert t.auths.schema == TABLES["authorization_transactions"] or [f.dataType for f in t.auths.schema] == [
            f.dataType for f in TABLES["authorization_transactions"]
        ]
        assert sorted(map(repr, health.health_scores(t).collect())) == want, fmt


def test_command_line_parameters_have_types():
    from cardlens.__main__ import available, parameter

    assert [parameter(x)[1] for x in ("a=none", "a=5", "a=2.5", "a=2025-07-01", "a=x=y")] == [None, 5, 2.5, dt.date(2025, 7, 1), "x=y"]
    assert "output_folder" not in available()
