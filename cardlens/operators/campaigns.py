"""Customers and sales a merchant can win back.

A customer is a merchant and masked card. Both jobs first reduce each
customer's authorizations to a bounded number of rows (one per day, or one per
stretch of the retry time) with partial sums in every map task, so a card
value that many people share never fills one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions import exact
from cardlens.functions.order_stats import running_totals
from cardlens.operators import base
from cardlens.operators.filters import between_dates
from cardlens.sources.tables import PaymentTables

CUSTOMER = ["merchant_id", "card_number_masked"]


def win_back_customers(t: PaymentTables, as_of: dt.date, absent_days: int = 30) -> DataFrame:
    """Customers whose last visit is at least ``absent_days`` before ``as_of``, each
    merchant's biggest spenders first.

    A visit is a day with an authorization of any status; later days than
    ``as_of`` don't count. ``usual_gap_days`` is the mean number of days between
    visits, null after a single one.
    """
    known = t.replace(auths=between_dates(t.auths, None, as_of))
    ua = base.authorizations(known, [*CUSTOMER, "amount", "transaction_time"]).dropna(subset=[*CUSTOMER, "transaction_time"])
    days = ua.groupBy(*CUSTOMER, F.to_date("transaction_time").alias("day")).agg(F.sum("amount").alias("spend"))
    visits = days.groupBy(*CUSTOMER).agg(
        F.count("*").alias("visits"), F.min("day").alias("first_visit"), F.max("day").alias("last_visit"), F.sum("spend").alias("spend")
    )
    absent = F.date_diff(F.lit(as_of), "last_visit")
    gap = exact.round_div(F.date_diff("last_visit", "first_visit") * 100, F.col("visits") - 1)
    gone = visits.where(absent >= absent_days).select(
        *CUSTOMER,
        "visits",
        "last_visit",
        absent.alias("days_absent"),
        exact.from_hundredths(gap).alias("usual_gap_days"),
        F.col("spend").cast("decimal(28,2)").alias("total_spend"),
    )
    order = [F.col("total_spend").desc_nulls_last(), F.col("card_number_masked").asc()]
    return running_totals(gone, ["merchant_id"], order, F.lit(1), "position")


def lost_sales(t: PaymentTables, retry_minutes: int = 60) -> DataFrame:
    """Refused, recovered and lost sales per merchant and card range (the card's first six characters).

    Tries of one customer belong to one sale while each follows the one before
    within ``retry_minutes``. A sale with a declined try is refused, and
    recovered if an approved one follows its first decline. What is lost is the
    largest declined amount of each refused sale that was not recovered.

    Tries within the same clock stretch of ``retry_minutes`` are always one
    sale, so they are added up first and only the stretches are put in order.
    """
    ua = base.authorizations(t, [*CUSTOMER, "amount", "auth_status", "transaction_time"])
    tries = ua.dropna(subset=[*CUSTOMER, "transaction_time"])
    time, declined = F.col("transaction_time"), base.status_is("declined")
    minute = F.date_diff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("long") * 1440 + F.hour(time) * 60 + F.minute(time)
    stretches = tries.groupBy(*CUSTOMER, F.floor(minute / retry_minutes).alias("stretch")).agg(
        F.min(time).alias("starts"),
        F.max(time).alias("ends"),
        F.min(F.when(declined, time)).alias("declined_at"),
        F.max(F.when(base.status_is("approved"), time)).alias("approved_at"),
        F.max(F.when(declined, F.col("amount"))).alias("declined_amount"),
    )
    in_order = Window.partitionBy(*CUSTOMER).orderBy("stretch")
    before = F.lag("ends").over(in_order)
    new_sale = before.isNull() | (F.col("starts") > before + F.expr(f"make_dt_interval(0, 0, {int(retry_minutes)}, 0)"))
    numbered = stretches.withColumn("new_sale", new_sale.cast("int")).withColumn("sale", F.sum("new_sale").over(in_order))
    sales = numbered.groupBy(*CUSTOMER, "sale").agg(
        F.min("declined_at").alias("declined_at"), F.max("approved_at").alias("approved_at"), F.max("declined_amount").alias("amount")
    )
    refused = F.col("declined_at").isNotNull()
    recovered = F.coalesce(F.col("approved_at") > F.col("declined_at"), F.lit(False))
    return sales.groupBy("merchant_id", F.substring("card_number_masked", 1, 6).alias("card_range")).agg(
        F.count("*").alias("sales"),
        F.count_if(refused).alias("refused_sales"),
        F.count_if(recovered).alias("recovered_sales"),
        F.coalesce(F.sum(F.when(refused & ~recovered, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("lost_amount"),
    )
