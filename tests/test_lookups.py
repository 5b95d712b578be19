"""Lookup answers equal the rows of the jobs they are defined by."""

import json
from decimal import Decimal

from cardlens import jobs


def plain(v):
    if isinstance(v, Decimal):
        return float(v)
    return v


def test_answers_equal_underlying_rows(spark, data_root):
    tables = str(data_root / "odd")
    answers = jobs.agent_lookup_answers(spark, tables).collect()
    perf = {r.merchant_id: r.asDict() for r in jobs.merchant_performance(spark, tables).collect()}
    settle = {r.auth_id: r.asDict() for r in jobs.settlement_status(spark, tables).collect()}
    alerts = {r.merchant_id: r for r in jobs.fraud_alerts(spark, tables).collect()}
    seen = set()
    for a in answers:
        body = json.loads(a.body)
        if a.status == "error":
            assert body["status"] == "error" and body["message"]
            if a.function == "get_merchant_performance" and a.merchant_id is not None:
                assert a.merchant_id not in perf
            if a.function == "get_settlement_status" and a.auth_id is not None:
                assert a.auth_id not in settle or settle[a.auth_id]["status"] == "error"
            continue
        seen.add(a.function)
        if a.function == "get_merchant_performance":
            want = {k: plain(v) for k, v in perf[a.merchant_id].items()}
            assert body == want
        elif a.function == "get_settlement_status":
            row = settle[a.auth_id]
            assert body["merchant_id"] == row["merchant_id"] and body["settlement_status"] == row["settlement_status"]
            assert body["settlement_amount"] == plain(row["settlement_amount"]) and body["status"] == "success"
        else:
            row = alerts.get(a.merchant_id)
            assert body["critical_fraud_alerts_count"] == (row.critical_fraud_alerts_count if row else 0)
            assert [x["fraud_type"] for x in body["alerts"]] == ([x.fraud_type for x in row.alerts] if row else [])
    assert seen == {"get_merchant_performance", "get_settlement_status", "get_fraud_alerts"}
