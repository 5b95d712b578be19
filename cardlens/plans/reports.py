"""Every merchant's monthly business report, written by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.operators import base
from cardlens.sources.tables import PaymentTables

KEYS = ["merchant_id", "month"]
MONEY = "decimal(28,2)"


def _money(total: F.Column) -> F.Column:
    return F.coalesce(total, F.lit(0)).cast(MONEY)


def monthly_merchant_reports(t: PaymentTables) -> DataFrame:
    """Sales, new and returning customers, fraud losses and payouts per merchant and calendar month.

    Settlements and fraud events count in the month of their sale. A fraud loss is an
    approved sale with a fraud event: a refused one cost nothing. Payouts hold
    one entry per currency, after fees.
    """
    columns = ["merchant_id", "card_number_masked", "amount", "auth_status", "transaction_time"]
    facts = base.auth_facts(t, columns).where(F.col("merchant_id").isNotNull() & F.col("transaction_time").isNotNull())
    sales = facts.withColumn("month", F.trunc("transaction_time", "month"))
    approved = base.status_is("approved")
    # A customer has one row per month from here on, also the one without a card.
    by_card = sales.groupBy("merchant_id", "card_number_masked", "month").agg(
        F.count("*").alias("n"),
        F.sum(F.when(approved, F.col("amount"))).alias("volume"),
        F.sum(F.when(approved & (F.col("events") > 0), F.col("amount"))).alias("fraud"),
    )
    first = F.min("month").over(Window.partitionBy("merchant_id", "card_number_masked"))
    known = F.col("card_number_masked").isNotNull()
    months = by_card.withColumn("first", first).groupBy(*KEYS).agg(
        F.sum("n").alias("authorizations"),
        _money(F.sum("volume")).alias("approved_volume"),
        F.count_if(known & (F.col("month") == F.col("first"))).alias("new_customers"),
        F.count_if(known & (F.col("month") > F.col("first"))).alias("returning_customers"),
        _money(F.sum("fraud")).alias("fraud_losses"),
    )
    paid = t.settlements.where(F.lower("settlement_status").isin("settled", "completed")).distinct()
    sums = (
        paid.join(sales.select("auth_id", *KEYS), "auth_id")
        .groupBy(*KEYS, F.upper("settlement_currency").alias("currency"))
        .agg(_money(F.sum("settlement_amount")).alias("settled"), _money(F.sum("network_fee")).alias("fees"))
    )
    entry = F.struct(
        F.col("currency").isNull().alias("last"), "currency", "settled", "fees", (F.col("settled") - F.col("fees")).cast(MONEY).alias("payout")
    )
    payouts = sums.groupBy(*KEYS).agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    listed = F.transform("entries", lambda e: F.struct(*[e[c].alias(c) for c in ("currency", "settled", "fees", "payout")]))
    empty = F.array().cast(f"array<struct<currency:string,settled:{MONEY},fees:{MONEY},payout:{MONEY}>>")
    return months.join(payouts, KEYS, "left").withColumn("payouts", F.coalesce(listed, empty)).drop("entries")


def write_by_month(reports: DataFrame, path: str) -> None:
    """Write the reports as JSON lines to ``path``, one folder per month, replacing those of an earlier run."""
    by_month = reports.repartitionByRange("month", "merchant_id")
    by_month.write.mode("overwrite").option("ignoreNullFields", "false").partitionBy("month").json(path)
