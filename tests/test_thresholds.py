"""Rule jobs under thresholds set by the user."""

import os

from cardlens import jobs


def test_stricter_thresholds_add_alerts_and_advice(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    usual = jobs.merchant_alerts(spark, tables).collect()
    assert usual == jobs.merchant_alerts(spark, tables, fraud=3, decline=15).collect()
    strict = {(r["merchant_id"], r["title"]) for r in jobs.merchant_alerts(spark, tables, fraud=-1, decline=-1).collect()}
    merchants = {r["merchant_id"] for r in usual}
    assert strict == {(m, t) for m in merchants for t in ("Fraud Spike Detected", "Decline Rate Surge")}
    advised = {(r["merchant_id"], r["type"]) for r in jobs.recommendations(spark, tables, repeat=101, approval=101).collect()}
    assert {(m, t) for m in merchants for t in ("Retention", "Payment UX")} <= advised
