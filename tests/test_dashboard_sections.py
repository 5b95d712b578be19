"""Every dashboard section equals the rows of the standalone job it nests."""

from cardlens import jobs
from cardlens.plans import dashboard
from cardlens.sources.tables import load_tables


def _key(v):
    return (v is None, v)


def test_sections_equal_flat_jobs(spark, data_root):
    tables = str(data_root / "odd")
    board = {r.merchant_id: r for r in dashboard.merchant_dashboards(load_tables(spark, tables)).collect()}

    def rows(job, fields):
        out = {}
        for r in getattr(jobs, job)(spark, tables).collect():
            out.setdefault(r.merchant_id, []).append(tuple(r[f] for f in fields))
        return out

    def single(job, fields):
        return {m: v[0] for m, v in rows(job, fields).items()}

    checks = {
        "health_score": (single("health_scores", dashboard.HEALTH_FIELDS), None),
        "benchmarks": (single("industry_benchmark", dashboard.BENCH_FIELDS), None),
        "pricing_signal": (single("pricing_signal", dashboard.PRICING_FIELDS), None),
        "transaction_health": (single("transaction_health", dashboard.TXN_FIELDS), None),
        "repeat_analysis": (single("repeat_analysis", dashboard.REPEAT_FIELDS), None),
        "peak_hours": (rows("peak_hours", dashboard.HOUR_FIELDS), lambda x: _key(x[0])),
        "customer_segments": (rows("segment_shares", dashboard.SEGMENT_FIELDS), lambda x: x[0]),
        "fraud_monitor": (rows("fraud_monitor", dashboard.FRAUD_FIELDS), lambda x: (x[0] is not None, x[0] or "")),
        "category_insights": (rows("category_insights", dashboard.CATEGORY_FIELDS), lambda x: x[-1]),
        "recommendations": (rows("recommendations", dashboard.REC_FIELDS), lambda x: x[0]),
        "alerts": (rows("merchant_alerts", dashboard.ALERT_FIELDS), lambda x: x[0]),
    }
    assert len(board) == load_tables(spark, tables).merchants.count()
    for section, (want, order) in checks.items():
        for mid, row in board.items():
            got = row[section]
            if order is None:
                assert (tuple(got) if got is not None else None) == want.get(mid), (section, mid)
            else:
                assert [tuple(x) for x in got] == sorted(want.get(mid, []), key=order), (section, mid)
