"""Jobs with free-worded text match their reference statements on the fixed columns."""

import pytest
from pyspark.sql import functions as F

from cardlens import jobs
from cardlens.oracles import row_statements

from compare import diff, duck, rows_of_duck, rows_of_spark

STATEMENTS = row_statements()


def fixed_columns(name, df):
    if name == "fraud_alerts":
        return df.select("merchant_id", F.posexplode("alerts").alias("p", "a")).select(
            "merchant_id", (F.col("p") + 1).alias("position"), "a.fraud_type", "a.risk_score", "a.reason", "a.detected_time"
        )
    if name == "monthly_merchant_reports":
        paid = F.aggregate("payouts", F.lit(0).cast("decimal(28,2)"), lambda total, p: (total + p["payout"]).cast("decimal(28,2)"))
        return df.withColumns({"currencies": F.size("payouts"), "payout": paid}).drop("payouts")
    if name == "daily_sums":
        return df.drop("customers")
    drop = {"text", "message"}
    return df.select(*[c for c in df.columns if c not in drop])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_fixed_columns_match(spark, data_root, scale, name):
    tables_dir = data_root / scale
    cols, got = rows_of_spark(fixed_columns(name, getattr(jobs, name)(spark, str(tables_dir))))
    want = rows_of_duck(duck(tables_dir), STATEMENTS[name], cols)
    assert len(got) == len(want), f"{name}: {len(got)} vs {len(want)}\n{diff(got, want)}"
    assert got == want, f"{name}:\n{diff(got, want)}"


def test_fraud_alert_counts(spark, data_root):
    df = jobs.fraud_alerts(spark, str(data_root / "odd"))
    assert df.where(F.col("critical_fraud_alerts_count") != F.size("alerts")).count() == 0
