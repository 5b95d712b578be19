"""Sums that every dashboard section is derived from.

One pass over the authorizations adds them up by merchant and card, by merchant
and hour, and by merchant and category code. Merchant totals, industry means and
cutoffs follow from these sums, so the authorizations are neither copied nor read
again. Sums of separate batches can be stored and added.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.lineage import as_table
from cardlens.operators import base, fraud
from cardlens.sources.tables import PaymentTables

MONEY = "decimal(28,2)"


@dataclass(frozen=True)
class Sums:
    """Additive figures of authorizations and matched fraud events.

    ``cards``: merchant, card, ``txn_count``, ``spend_sum``, ``spend_n``.
    ``hours``: merchant, hour of day, ``n``, ``approved``, ``declined``, ``flagged``, ``amount_sum``, ``amount_n`` and
    ``spread``, the sum of squared deviations of the amounts from their mean.
    ``codes``: merchant, category code, ``txn_count``, ``amount_sum``, ``amount_n``; here the merchant may be null.
    ``events``: merchant, fraud type, ``fraud_txns``, ``risk_sum``, ``risk_n``.
    """

    cards: DataFrame
    hours: DataFrame
    codes: DataFrame
    events: DataFrame

    def totals(self) -> DataFrame:
        """The figures of :func:`cardlens.operators.base.merchant_totals`, with ``flagged``."""
        variance = F.when(F.col("amount_n") > 1, F.col("spread") / (F.col("amount_n") - 1))
        return add_hours(self.hours, ["merchant_id"]).withColumn("amount_sd", F.sqrt(variance)).drop("spread")

    def industries(self) -> DataFrame:
        """The figures of :func:`cardlens.operators.industry.industry_sums`."""
        return add(self.codes.where(F.col("mcc").isNotNull()), ["mcc"])


def add(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` summed over everything but ``keys``; sums keep their types."""
    measures = [f for f in rows.schema.fields if f.name not in ("merchant_id", "card_number_masked", "mcc", "fraud_type")]
    return rows.groupBy(*keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in measures])


def add_hours(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Like :func:`add` for ``hours``, whose spread also grows with the distance between the means of the parts.

    A group has a part for each hour of the day and stored batch at most.
    """
    counts = ["n", "approved", "declined", "flagged", "amount_n"]
    mean = F.col("amount_sum").cast("double") / F.col("amount_n")
    grouped = rows.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in counts],
        F.sum("amount_sum").cast(MONEY).alias("amount_sum"),
        F.collect_list(F.when(F.col("amount_n") > 0, F.struct("amount_n", "spread", (F.col("amount_sum").cast("double") / F.col("amount_n")).alias("mean")))).alias("parts"),
    )
    grouped = grouped.withColumn("mean", mean)
    spread = F.aggregate("parts", F.lit(0.0), lambda total, p: total + p["spread"] + p["amount_n"] * F.pow(p["mean"] - F.col("mean"), F.lit(2.0)))
    return grouped.withColumn("spread", spread).drop("parts", "mean")


def add_up(t: PaymentTables) -> Sums:
    """The sums of ``t``, stored: authorizations are read once, and their ids once more to match fraud events."""
    facts = base.auth_facts(t).withColumn("hour", F.hour("transaction_time").cast("int"))
    keys = ["merchant_id", "card_number_masked", "hour", "mcc"]
    # The bits of the grouping id tell which of the keys are summed over.
    grain = F.when(F.grouping_id() == 0b0011, "cards").when(F.grouping_id() == 0b0101, "hours").otherwise("codes")
    rows = facts.groupingSets([keys[:2], [keys[0], keys[2]], [keys[0], keys[3]]], *keys).agg(
        grain.alias("grain"),
        F.count("*").alias("n"),
        F.count_if(base.status_is("approved")).alias("approved"),
        F.count_if(base.status_is("declined")).alias("declined"),
        F.count_if(F.col("events") > 0).alias("flagged"),
        F.sum("amount").cast(MONEY).alias("amount_sum"),
        F.count("amount").alias("amount_n"),
        F.coalesce(F.var_pop("amount") * F.count("amount"), F.lit(0.0)).alias("spread"),
    )
    stored = as_table(rows, "payment-sums", by="grain")
    known = F.col("merchant_id").isNotNull()
    flagged = t.auths.select("auth_id", "merchant_id").join(t.frauds.select("auth_id"), "auth_id", "left_semi").distinct()
    return Sums(
        cards=stored.where(known & (F.col("grain") == "cards")).select(*keys[:2], F.col("n").alias("txn_count"), F.col("amount_sum").alias("spend_sum"), F.col("amount_n").alias("spend_n")),
        hours=stored.where(known & (F.col("grain") == "hours")).select("merchant_id", "hour", "n", "approved", "declined", "flagged", "amount_sum", "amount_n", "spread"),
        codes=stored.where(F.col("grain") == "codes").select("merchant_id", "mcc", F.col("n").alias("txn_count"), "amount_sum", "amount_n"),
        events=fraud.event_totals(t.frauds.join(flagged, "auth_id")),
    )
