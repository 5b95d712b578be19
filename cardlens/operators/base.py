"""Shared building blocks: one row per authorization, fraud matches, and the
aggregates the dashboard sections are derived from.

The authorization feed is at-least-once: a re-delivered authorization is an
exact copy of an earlier row.  ``unique_auths`` removes the copies with one
aggregation keyed on ``auth_id``.  Its output is hash-partitioned by
``auth_id``, so the joins with per-authorization fraud counts that follow are
co-partitioned and only the (much smaller) fraud side is shuffled.

Everything after that point is an aggregation by merchant, card, code or hour
with partial (map-side) aggregation, so a merchant holding a large share of
all rows never lands whole in one task: its rows are combined inside every
map task first and only one partial row per task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.sources.tables import PaymentTables

AUTH_COLUMNS = [
    "auth_id",
    "merchant_id",
    "card_number_masked",
    "mcc",
    "amount",
    "auth_status",
    "transaction_time",
]


def status_is(value: str) -> Column:
    """Status equals ``value`` ignoring case; no trimming, so 'APPROVED ' is not approved."""
    return F.lower(F.col("auth_status")) == F.lit(value)


def unique_auths(auths: DataFrame, columns: list[str] | None = None, parts: int | None = None) -> DataFrame:
    """One row per ``auth_id`` (copies of a re-delivered authorization are identical).

    Because copies are equal in every column, a hash ``distinct`` over the
    selected columns is exact.  Repartitioning on ``auth_id`` first makes that
    single exchange satisfy both the distinct and later joins on ``auth_id``,
    and avoids the sort-based ``first()`` aggregation that a keyed
    ``dropDuplicates`` plans for string columns.  ``parts`` is the number of
    partitions: a task holds its rows in memory, so it should grow with the input.
    """
    cols = list(columns or AUTH_COLUMNS)
    if "auth_id" not in cols:
        cols = ["auth_id", *cols]
    return auths.select(*cols).repartition(*([parts] if parts else []), "auth_id").distinct()


def authorizations(t: PaymentTables, columns: list[str] | None = None) -> DataFrame:
    """Unique authorizations of ``t`` with ``columns`` (``auth_id`` always included)."""
    if t.auths_unique:
        cols = list(columns or AUTH_COLUMNS)
        return t.auths.select(*(cols if "auth_id" in cols else ["auth_id", *cols]))
    return unique_auths(t.auths, columns, t.auth_parts)


def with_unique_auths(t: PaymentTables) -> PaymentTables:
    """The same tables with authorizations de-duplicated once, for jobs that
    derive many results from one plan: every branch then reads the same
    ``auth_id`` exchange, which Spark computes once and reuses."""
    if t.auths_unique:
        return t
    return t.replace(auths=unique_auths(t.auths, parts=t.auth_parts), auths_unique=True)


def dealt_by(t: PaymentTables, rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with equal ``keys`` together, in as many partitions as the authorizations are de-duplicated in.

    For groups that are nearly as many as the authorizations, such as merchants' days:
    adding them up before the shuffle saves little, and a task holds its groups in memory.
    """
    return rows.repartition(t.auth_parts, *keys) if t.auth_parts else rows


def fraud_counts(frauds: DataFrame) -> DataFrame:
    """``auth_id, events``: number of fraud events naming each authorization id."""
    return frauds.where(F.col("auth_id").isNotNull()).groupBy("auth_id").agg(F.count("*").alias("events"))


def auth_facts(t: PaymentTables, columns: list[str] | None = None) -> DataFrame:
    """Unique authorizations with ``events``, their number of fraud events (0 when clean)."""
    ua = authorizations(t, columns)
    return ua.join(fraud_counts(t.frauds), "auth_id", "left").withColumn(
        "events", F.coalesce(F.col("events"), F.lit(0).cast("long"))
    )


def fraud_matches(t: PaymentTables, auth_columns: list[str] | None = None) -> DataFrame:
    """Fraud events joined to the (unique) authorization they name.

    Events naming no authorization are dropped.  Each event yields one row
    carrying the authorization's ``merchant_id`` (and any extra
    ``auth_columns``).
    """
    cols = ["auth_id", "merchant_id", *(auth_columns or [])]
    ua = authorizations(t, cols)
    return t.frauds.join(ua, "auth_id", "inner")


def merchant_totals(facts: DataFrame) -> DataFrame:
    """Merchant-grain totals over unique authorizations of non-null merchants.

    ``n`` authorizations, ``approved``/``declined`` by case-insensitive status,
    ``flagged`` with at least one fraud event, ``amount_sum``/``amount_n`` over
    non-null amounts and the sample standard deviation ``amount_sd``; each
    measure is present when its input column is.
    """
    aggs = [F.count("*").alias("n")]
    if "auth_status" in facts.columns:
        aggs += [
            F.count_if(status_is("approved")).alias("approved"),
            F.count_if(status_is("declined")).alias("declined"),
        ]
    if "amount" in facts.columns:
        aggs += [
            F.sum("amount").alias("amount_sum"),
            F.count("amount").alias("amount_n"),
            F.stddev_samp("amount").alias("amount_sd"),
        ]
    if "events" in facts.columns:
        aggs.append(F.count_if(F.col("events") > 0).alias("flagged"))
    return facts.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(*aggs)


def card_totals(auths: DataFrame) -> DataFrame:
    """Customer grain: one row per (merchant, masked card), null card included.

    ``txn_count`` authorizations, ``spend_sum``/``spend_n`` over non-null
    amounts.  Input must already hold unique authorizations.
    """
    return (
        auths.where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id", "card_number_masked")
        .agg(
            F.count("*").alias("txn_count"),
            F.sum("amount").alias("spend_sum"),
            F.count("amount").alias("spend_n"),
        )
    )


def code_totals(auths: DataFrame, keys: list[str]) -> DataFrame:
    """Totals by ``keys`` (for example merchant and code): rows and non-null amounts."""
    return auths.groupBy(*keys).agg(
        F.count("*").alias("txn_count"),
        F.sum("amount").alias("amount_sum"),
        F.count("amount").alias("amount_n"),
    )
