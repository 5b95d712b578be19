"""Answering assistant lookup requests in bulk.

A request names a function and carries ``name``/``value`` parameter pairs.
Instead of one database round trip per request, the whole request table is
answered with three joins: requests for merchant performance against the
merchant performance table, settlement requests against the settlement
status of just the requested authorizations, and fraud-alert requests
against the per-merchant alert lists.  Each answer is serialised to a JSON
body with ``to_json``; nothing is evaluated row by row in Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators import fraud, health, settlements
from cardlens.sources.tables import PaymentTables

PERFORMANCE = "get_merchant_performance"
SETTLEMENT = "get_settlement_status"
FRAUD_ALERTS = "get_fraud_alerts"

# An integer parameter: optional white space, optional sign, ASCII digits, optional white space.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"

JSON_OPTIONS = {"ignoreNullFields": "false"}

# Requests for the same merchant or authorization are spread over this many join keys.
SPREAD = 16


def join_spread(requests: DataFrame, answers: DataFrame, key: str, answer_key: str) -> DataFrame:
    """Left join of ``requests`` to their one answer, with the requests of each key in :data:`SPREAD` parts.

    Callers that leave out the id all ask for the same default, which may be a
    large share of the table. The answers, one row per id asked for, are copied to every part.
    """
    part = F.pmod(F.xxhash64("request_id"), F.lit(SPREAD)).cast("int")
    copies = answers.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    placed = requests.withColumn("_part", part)
    return placed.join(copies, (F.col(key) == F.col(answer_key)) & (F.col("_part") == F.col("_copy")), "left").drop("_part", "_copy")


def last_parameter(name: str) -> tuple[Column, Column]:
    """``(present, value)`` of the last pair called ``name``; a null list is empty."""
    pairs = F.filter(F.coalesce(F.col("parameters"), F.array()), lambda p: p["name"] == F.lit(name))
    present = F.size(pairs) > 0
    value = F.when(present, F.element_at(pairs, -1)["value"])
    return present, value


def parse_requests(requests: DataFrame) -> DataFrame:
    """Requests with the parameters they use parsed.

    Adds ``mid`` (the merchant id: 0 when absent, null when null or not an
    integer), ``mid_ok``, ``aid`` (the auth id: empty when absent, null when
    null) and ``kind`` (the function when known, else null).
    """
    m_present, m_value = last_parameter("merchant_id")
    a_present, a_value = last_parameter("auth_id")
    digits = F.regexp_extract(F.coalesce(m_value, F.lit("")), INTEGER_TEXT, 1)
    parsed = F.when(m_value.isNotNull() & (digits != ""), F.expr("try_cast(_digits AS BIGINT)"))
    fn = F.col("function")
    kind = F.when(fn.isin(PERFORMANCE, SETTLEMENT, FRAUD_ALERTS), fn)
    return (
        requests.withColumn("_digits", digits)
        .withColumn("kind", kind)
        .withColumn("mid", F.when(~m_present, F.lit(0).cast("long")).otherwise(parsed))
        .withColumn("mid_ok", (~m_present) | parsed.isNotNull())
        .withColumn("mid_raw", m_value)
        .withColumn("aid", F.when(~a_present, F.lit("")).otherwise(a_value))
        .drop("_digits")
    )


def _error(message: Column) -> Column:
    return F.to_json(F.struct(F.lit("error").alias("status"), message.alias("message")), JSON_OPTIONS)


def answer_requests(t: PaymentTables, requests: DataFrame | None = None) -> DataFrame:
    """``request_id, function, status, merchant_id, auth_id, body`` for every request.

    Performance answers are the merchant's lifetime profile (error for an
    unknown merchant); settlement answers are the chosen settlement of the
    authorization (error when there is none); fraud-alert answers list the
    merchant's latest high-risk events (an empty list for an unknown
    merchant).  An unknown function or an unusable parameter is an error.
    """
    req = parse_requests(requests if requests is not None else t.requests)

    # Only requested merchants and authorizations are looked up, so the work
    # follows the request table rather than the whole history.
    wanted_merchants = (
        req.where(F.col("kind").isin(PERFORMANCE, FRAUD_ALERTS) & F.col("mid").isNotNull())
        .select(F.col("mid").alias("merchant_id"))
        .distinct()
    )
    tm = t.replace(
        merchants=t.merchants.join(wanted_merchants, "merchant_id", "left_semi"),
        auths=t.auths.join(wanted_merchants, "merchant_id", "left_semi"),
    )
    perf = health.merchant_performance(tm)
    perf_body = F.to_json(
        F.struct(
            "merchant_id", "merchant_name", "category", "avg_ticket_size", "risk_level", "transaction_count", "total_volume", "approval_rate"
        ),
        JSON_OPTIONS,
    )
    perf_ans = perf.select(F.col("merchant_id").alias("_pm"), perf_body.alias("_perf_body"))

    wanted_auths = req.where(F.col("kind") == SETTLEMENT).select(F.col("aid").alias("auth_id")).where(
        F.col("auth_id").isNotNull()
    ).distinct()
    st = settlements.settlement_status(t, wanted_auths)
    st_body = F.to_json(
        F.struct(
            "status", "auth_id", "merchant_id", "settlement_amount", "currency", "date", "settlement_status", "network_fee"
        ),
        JSON_OPTIONS,
    )
    st_ans = st.select(F.col("auth_id").alias("_sa"), F.col("status").alias("_st_status"), st_body.alias("_st_body"))

    alerts = fraud.fraud_alerts(tm)
    fa_ans = alerts.select(F.col("merchant_id").alias("_fm"), "critical_fraud_alerts_count", "alerts")

    is_perf = F.col("kind") == PERFORMANCE
    is_st = F.col("kind") == SETTLEMENT
    is_fa = F.col("kind") == FRAUD_ALERTS
    # Each request joins only the answers of its function.
    parts = [
        join_spread(req.where(is_perf), perf_ans, "mid", "_pm"),
        join_spread(req.where(is_st), st_ans, "aid", "_sa"),
        join_spread(req.where(is_fa), fa_ans, "mid", "_fm"),
        req.where(F.col("kind").isNull()),
    ]
    joined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    fa_body = F.to_json(
        F.struct(
            F.col("mid").alias("merchant_id"),
            F.coalesce(F.col("critical_fraud_alerts_count"), F.lit(0)).alias("critical_fraud_alerts_count"),
            F.coalesce(F.col("alerts"), F.array().cast(f"array<{fraud.ALERT_TYPE}>")).alias("alerts"),
        ),
        JSON_OPTIONS,
    )
    bad_id = F.concat(F.lit("merchant_id must be an integer, got "), F.coalesce(F.to_json(F.array(F.col("mid_raw"))), F.lit("null")))
    ok = (
        F.when(is_perf & F.col("mid_ok") & F.col("_perf_body").isNotNull(), True)
        .when(is_st & (F.col("_st_status") == "success"), True)
        .when(is_fa & F.col("mid_ok"), True)
        .otherwise(False)
    )
    body = (
        F.when(is_perf & F.col("_perf_body").isNotNull(), F.col("_perf_body"))
        .when(is_perf & F.col("mid_ok"), _error(F.concat(F.lit("there is no merchant with id "), F.col("mid").cast("string"))))
        .when(is_st & (F.col("_st_status") == "success"), F.col("_st_body"))
        .when(is_st & F.col("aid").isNull(), _error(F.lit("auth_id must not be null")))
        .when(is_st, _error(F.concat(F.lit("nothing has been settled under auth_id "), F.to_json(F.array(F.col("aid"))))))
        .when(is_fa & F.col("mid_ok"), fa_body)
        .when(is_perf | is_fa, _error(bad_id))
        .otherwise(
            _error(F.concat(F.lit("unknown lookup "), F.coalesce(F.to_json(F.array(F.col("function"))), F.lit("null"))))
        )
    )
    uses_mid = is_perf | is_fa
    return joined.select(
        "request_id",
        "function",
        F.when(ok, F.lit("success")).otherwise(F.lit("error")).alias("status"),
        F.when(uses_mid, F.col("mid")).alias("merchant_id"),
        F.when(is_st, F.col("aid")).alias("auth_id"),
        body.alias("body"),
    )


def agent_lookup_answers(t: PaymentTables) -> DataFrame:
    """Answers to the stored assistant lookup requests."""
    if t.requests is None:
        raise ValueError("this job needs the agent_requests table")
    return answer_requests(t)
