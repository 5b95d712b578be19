"""Activity by hour of day, the merchant directory and question intents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.order_stats import global_positions
from cardlens.operators import base
from cardlens.sources.tables import PaymentTables


def peak_hours(t: PaymentTables) -> DataFrame:
    """Count and volume of each merchant's authorizations by hour of day (0-23).

    Null times form one row with a null hour; hours without authorizations
    have no row.
    """
    ua = base.authorizations(t, ["merchant_id", "amount", "transaction_time"])
    return (
        ua.where(F.col("merchant_id").isNotNull())
        .withColumn("hour", F.hour("transaction_time").cast("int"))
        .groupBy("merchant_id", "hour")
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("amount").cast("decimal(28,2)").alias("total_volume"),
        )
    )


def busiest_hours(t: PaymentTables, k: int = 3, hours: DataFrame | None = None) -> DataFrame:
    """Each merchant's ``k`` busiest hours by authorization count, ties by earlier hour."""
    h = hours if hours is not None else peak_hours(t)
    w = Window.partitionBy("merchant_id").orderBy(F.col("transaction_count").desc(), F.col("hour").asc())
    return (
        h.where(F.col("hour").isNotNull())
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("merchant_id", "position", "hour", "transaction_count", "total_volume")
    )


def merchant_directory(t: PaymentTables) -> DataFrame:
    """All merchants numbered by name (binary order, nulls last, ties by id).

    The numbering is a range-partitioned sort plus per-partition offsets
    (:func:`cardlens.functions.order_stats.global_positions`), so no single
    task sorts the whole merchant table.
    """
    order = [F.col("merchant_name").asc_nulls_last(), F.col("merchant_id").asc()]
    return global_positions(t.merchants.select("merchant_id", "merchant_name"), order)


# Keywords per intent, tested in this order as lower-case substrings; the first match wins.
INTENT_KEYWORDS = (
    ("revenue", ("revenue", "weekend")),
    ("fraud", ("fraud", "risk")),
    ("retention", ("repeat", "retention", "loyalty")),
    ("category", ("category", "product", "performing")),
    ("benchmark", ("industry", "benchmark", "compare")),
    ("segments", ("segment", "customer")),
)


def intent_of(text: F.Column) -> F.Column:
    """Intent of a question by the first matching keyword group, else ``general``."""
    lowered = F.lower(text)
    expr = None
    for intent, words in INTENT_KEYWORDS:
        cond = F.lit(False)
        for w in words:
            cond = cond | lowered.contains(w)
        expr = F.when(cond, F.lit(intent)) if expr is None else expr.when(cond, F.lit(intent))
    return expr.otherwise(F.lit("general"))


def classify_questions(df: DataFrame, column: str = "question_text") -> DataFrame:
    """Input rows with an ``intent`` column; null and blank (white space only) questions dropped."""
    blank = F.col(column).rlike(r"^[\s\x0B\pZ]*$")
    return df.where(F.col(column).isNotNull() & ~blank).withColumn(
        "intent", intent_of(F.col(column))
    )


def question_intents(t: PaymentTables) -> DataFrame:
    """``question_id, merchant_id, intent`` for every non-blank merchant question."""
    if t.questions is None:
        raise ValueError("this job needs the assistant_questions table")
    return classify_questions(t.questions).select("question_id", "merchant_id", "intent")
