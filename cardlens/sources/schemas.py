"""Declared schemas of the payment tables.

Every table is read with these types so that a file written with a wider or
narrower type (for example a double amount) is cast once at the scan instead
of changing the meaning of every downstream aggregate.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

MERCHANTS = T.StructType(
    [
        T.StructField("merchant_id", T.LongType(), False),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("mcc", T.StringType()),
        T.StructField("mcc_description", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("avg_ticket_size", MONEY),
        T.StructField("risk_level", T.StringType()),
    ]
)

AUTHORIZATIONS = T.StructType(
    [
        T.StructField("auth_id", T.StringType(), False),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("card_number_masked", T.StringType()),
        T.StructField("mcc", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("auth_status", T.StringType()),
        T.StructField("transaction_time", T.TimestampNTZType()),
    ]
)

FRAUD_EVENTS = T.StructType(
    [
        T.StructField("fraud_id", T.StringType(), False),
        T.StructField("auth_id", T.StringType()),
        T.StructField("fraud_type", T.StringType()),
        T.StructField("risk_score", T.IntegerType()),
        T.StructField("fraud_reason", T.StringType()),
        T.StructField("detected_time", T.TimestampNTZType()),
    ]
)

SETTLEMENTS = T.StructType(
    [
        T.StructField("auth_id", T.StringType(), False),
        T.StructField("settlement_amount", MONEY),
        T.StructField("settlement_currency", T.StringType()),
        T.StructField("settlement_date", T.DateType()),
        T.StructField("settlement_status", T.StringType()),
        T.StructField("network_fee", MONEY),
    ]
)

PARAMETER = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]
)

AGENT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.StringType(), False),
        T.StructField("agent", T.StringType()),
        T.StructField("action_group", T.StringType()),
        T.StructField("function", T.StringType()),
        T.StructField("parameters", T.ArrayType(PARAMETER)),
        T.StructField("received_at", T.TimestampNTZType(), False),
    ]
)

QUESTIONS = T.StructType(
    [
        T.StructField("question_id", T.LongType(), False),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("asked_at", T.TimestampNTZType(), False),
        T.StructField("question_text", T.StringType()),
    ]
)

BLOCKED = T.StructType(
    [
        T.StructField("auth_id", T.StringType(), False),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("card_number_masked", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("transaction_time", T.TimestampNTZType()),
    ]
)

# Table name -> declared schema, in load order.
TABLES: dict[str, T.StructType] = {
    "merchants": MERCHANTS,
    "authorization_transactions": AUTHORIZATIONS,
    "fraud_events": FRAUD_EVENTS,
    "settlement_transactions": SETTLEMENTS,
    "agent_requests": AGENT_REQUESTS,
    "assistant_questions": QUESTIONS,
    "blocked_authorizations": BLOCKED,
}
