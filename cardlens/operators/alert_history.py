"""When each merchant's alerts were on, day by day.

An alert of a day looks at the authorizations of the 30-day preset ending that
day. These rolling counts change only on days with authorizations and when
such a day leaves the window, so only those days are computed: at most two
for every day of the data, however many authorizations a merchant has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions import exact
from cardlens.operators import base
from cardlens.operators.filters import period_bounds
from cardlens.operators.rules import DEFAULT, Thresholds
from cardlens.sources.tables import PaymentTables

COUNTS = ["n", "declined", "flagged"]


def _window_days() -> int:
    """Number of dates in the 30-day preset."""
    start, end = period_bounds("30d", dt.date(2000, 12, 31))
    return (end - start).days + 1


def alert_history(t: PaymentTables, thresholds: Thresholds = DEFAULT) -> DataFrame:
    """One row per merchant, alert and unbroken run of days with it, with the highest rate and its first day.

    Days run to the last date of the data; ``ongoing`` tells that the run reaches it.
    Days whose window holds no authorization have no alert.
    """
    facts = base.auth_facts(t, ["auth_id", "merchant_id", "auth_status", "transaction_time"])
    timed = facts.where(F.col("merchant_id").isNotNull() & F.col("transaction_time").isNotNull())
    dated = timed.select("merchant_id", F.to_date("transaction_time").alias("date"), "auth_status", "events")
    daily = base.dealt_by(t, dated, "merchant_id", "date").groupBy("merchant_id", "date").agg(
        F.count("*").alias("n"), F.count_if(base.status_is("declined")).alias("declined"), F.count_if(F.col("events") > 0).alias("flagged")
    )
    steps = F.array(
        F.struct("date", *COUNTS),
        F.struct(F.date_add("date", _window_days()).alias("date"), *[(-F.col(c)).alias(c) for c in COUNTS]),
    )
    # At most two rows for each day of a merchant, so all of a merchant's can be in one partition from here on.
    stepped = base.dealt_by(t, daily.select("merchant_id", F.inline(steps)), "merchant_id")
    changes = stepped.groupBy("merchant_id", "date").agg(*[F.sum(c).alias(c) for c in COUNTS])
    by_day = Window.partitionBy("merchant_id").orderBy("date")
    # The last date is one row.
    last = F.broadcast(t.auths.agg(F.to_date(F.max("transaction_time")).alias("last")).withColumn("_one", F.lit(1)))
    rolling = (
        changes.select("merchant_id", "date", *[F.sum(c).over(by_day).alias(c) for c in COUNTS], F.lead("date").over(by_day).alias("next"))
        .withColumn("_one", F.lit(1))
        .join(last, "_one")
        .where(F.col("date") <= F.col("last"))
    )
    rates = F.array(
        *[
            F.struct(F.lit(title).alias("title"), rate.alias("rate"), ((F.col("n") > 0) & (rate > limit)).alias("on"))
            for title, rate, limit in (
                ("Fraud Spike Detected", exact.rate(F.col("flagged"), F.col("n")), thresholds.fraud),
                ("Decline Rate Surge", exact.rate(F.col("declined"), F.col("n")), thresholds.decline),
            )
        ]
    )
    until = F.least(F.date_sub("next", 1), F.col("last"))
    spans = rolling.join(t.merchants.select("merchant_id"), "merchant_id", "left_semi").select(
        "merchant_id", "date", until.alias("until"), "last", F.inline(rates)
    )
    # Spans follow each other without gaps, so a run ends where a span without the alert begins.
    ended = F.count_if(~F.col("on")).over(Window.partitionBy("merchant_id", "title").orderBy("date"))
    runs = spans.withColumn("run", ended).where("on").groupBy("merchant_id", "title", "run")
    return runs.agg(
        F.min("date").alias("start_date"),
        F.max("until").alias("end_date"),
        F.max("rate").alias("peak_rate"),
        F.min_by("date", F.struct(-F.col("rate"), "date")).alias("peak_date"),
        F.max(F.col("until") == F.col("last")).alias("ongoing"),
    ).drop("run")
