"""What the alert streams must remember, and what forgetting sooner would cost.

A stream remembers every authorization id, to count re-deliveries once and to
match fraud events that come late. This report tells how old these ids are and
how many fraud events would find theirs forgotten under any limit of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.operators import base
from cardlens.sources.tables import PaymentTables


def stream_state_compaction(t: PaymentTables, as_of: dt.date) -> DataFrame:
    """``age_days, keys, older_keys, events_lost`` for every age of remembered ids on ``as_of``.

    Forgetting ids after ``age_days`` days would free ``older_keys`` ids and
    miss ``events_lost`` fraud events. Ids without a time have a null age and are never
    forgotten.
    """
    ids = base.authorizations(t, ["transaction_time"]).select("auth_id", F.to_date("transaction_time").alias("sold"))
    ages = ids.groupBy(F.date_diff(F.lit(as_of), "sold").alias("days")).agg(F.count("*").alias("keys"))
    delay = F.date_diff(F.to_date("detected_time"), F.col("sold"))
    late = t.frauds.select("auth_id", "detected_time").join(ids, "auth_id").groupBy(delay.alias("days")).agg(F.count("*").alias("events"))
    # One row per number of days, so the running sums over all of them stay small.
    days = (
        ages.unionByName(late.where(F.col("days").isNotNull()), allowMissingColumns=True)
        .groupBy("days")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("keys", "events")])
    )
    more = Window.orderBy(F.col("days").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        F.col("days").alias("age_days"),
        "keys",
        *[
            F.when(F.col("days").isNotNull(), F.coalesce(F.sum(c).over(more), F.lit(0))).alias(name)
            for c, name in (("keys", "older_keys"), ("events", "events_lost"))
        ],
    ).where(F.col("keys") > 0)
