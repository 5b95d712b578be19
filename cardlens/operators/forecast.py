"""A daily forecast of every merchant's authorizations and volume.

Single days of a merchant are mostly chance, so the forecast is a mean over
half a year. Each weekday's own mean is drawn half way towards the mean of all
days, which keeps a real weekly pattern and removes most of an accidental one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.operators import base
from cardlens.operators.filters import between_dates
from cardlens.sources.tables import PaymentTables

HISTORY_DAYS = 26 * 7


def sales_forecast(t: PaymentTables, start: dt.date, days: int = 31) -> DataFrame:
    """``expected_authorizations`` and ``expected_volume`` of every merchant for ``days`` dates from ``start``.

    Only authorizations before ``start`` are used. A merchant that started
    within the last half year is averaged since its first day, over at least
    a week; one without sales in that time is expected to stay without.
    """
    past = t.replace(auths=between_dates(t.auths, None, start - dt.timedelta(days=1)))
    ua = base.authorizations(past, ["merchant_id", "amount", "transaction_time"]).where(F.col("merchant_id").isNotNull())
    recent = F.col("transaction_time") >= F.lit(start - dt.timedelta(days=HISTORY_DAYS)).cast("timestamp_ntz")
    weekday = F.weekday("transaction_time")
    merchants = ua.groupBy("merchant_id").agg(
        F.least(F.greatest(F.date_diff(F.lit(start), F.to_date(F.min("transaction_time"))), F.lit(7)), F.lit(HISTORY_DAYS)).alias("observed"),
        F.count_if(recent).alias("n"),
        F.coalesce(F.sum(F.when(recent, F.col("amount"))), F.lit(0)).cast("double").alias("amount"),
        F.array(*[F.count_if(recent & (weekday == d)) for d in range(7)]).alias("by_weekday"),
    )
    dates = F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1)))
    daily = F.col("n") / F.col("observed")
    same_weekday = F.get("by_weekday", F.weekday("day")) / (F.col("observed") / 7)
    expected = (daily + same_weekday) / 2
    ticket = F.when(F.col("n") > 0, F.col("amount") / F.col("n")).otherwise(0.0)
    return merchants.withColumn("day", F.explode(dates)).select(
        "merchant_id", "day", expected.alias("expected_authorizations"), (expected * ticket).alias("expected_volume")
    )
