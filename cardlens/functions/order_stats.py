"""Exact order statistics per group without sending a group to one task.

The high-spender cutoff is a 75th percentile of customer means per merchant
(or over the whole platform).  An exact ``percentile`` aggregate keeps each
group's values in memory, and a window partitioned by merchant sorts a
merchant's customers in a single task; both fail when one merchant holds a
third of all customers.

Here equal values of a group are first counted into one row. These rows are
range-partitioned on ``(group keys, value)``, so a large group is spread over
many partitions in sorted order, also when most of its values are equal.
Per-(group, partition) counts are tiny; their running sums tell, for each group, which
partition holds the requested position and at which offset.  Only the rows
of that (group, partition) chunk are then ranked, and a chunk is never
larger than one range partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.lineage import cut

_GROUP = "_group"


def kth_smallest(
    values: DataFrame, keys: list[str], value: str, positions: DataFrame, partitions: int | None = None, upto: str | None = None
) -> DataFrame:
    """The value at zero-based ascending position ``k`` of each group.

    ``values`` holds ``keys`` and ``value`` (nulls are ignored); ``positions``
    holds ``keys`` and ``k``.  Returns ``keys`` and ``kth``; a group whose
    ``k`` is outside ``[0, count)`` gets no row.  With no ``keys`` the whole
    input is one group and ``positions`` has a single row.  ``upto`` names an
    additional column: how many values of the group are not above ``kth``.
    """
    if not keys:
        values = values.withColumn(_GROUP, F.lit(0))
        positions = positions.withColumn(_GROUP, F.lit(0))
        keys = [_GROUP]
    spark = values.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Checkpointed so that the chunk counts and the chunk rows below come from
    # one and the same range partitioning, however the two branches are planned.
    ranged = cut(
        values.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count("*").alias("_times"))
        .repartitionByRange(n_parts, *[F.col(k) for k in keys], F.col(value))
        .withColumn("_pid", F.spark_partition_id())
    )
    chunks = ranged.groupBy(*keys, "_pid").agg(F.sum("_times").alias("_cnt"))
    running = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chunks = chunks.withColumn("_end", F.sum("_cnt").over(running))
    start = F.col("_end") - F.col("_cnt")
    target = (
        chunks.join(positions.select(*keys, "k"), keys)
        .where((F.col("k") >= start) & (F.col("k") < F.col("_end")))
        .select(*keys, "_pid", start.alias("_start"), (F.col("k") - start).alias("_local"))
    )
    within = Window.partitionBy(*keys, "_pid").orderBy(F.col(value)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = (
        ranged.join(target, [*keys, "_pid"])
        .withColumn("_upto", F.sum("_times").over(within))
        .where((F.col("_local") < F.col("_upto")) & (F.col("_local") >= F.col("_upto") - F.col("_times")))
        .select(*keys, F.col(value).alias("kth"), *([(F.col("_start") + F.col("_upto")).alias(upto)] if upto else []))
    )
    return picked.drop(_GROUP) if keys == [_GROUP] else picked


def upper_quartile_position(n) -> F.Column:
    """Zero-based position ``floor(0.75 * (n - 1))`` of the interpolated 75th percentile's lower neighbour."""
    return F.call_function("div", (F.col(n) - 1) * 3, F.lit(4))


def global_positions(df: DataFrame, order: list, name: str = "position", partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1-based position in ``order`` over the whole table.

    A window without a partition would sort everything in one task.  Here
    rows are range-partitioned and sorted by ``order`` (checkpointed, so
    every branch sees the same partitioning); each row's index inside its
    partition comes from ``monotonically_increasing_id`` (which encodes the
    partition in its upper bits and counts rows in the lower 33), and the
    partition's offset from the counts of the partitions before it, a table
    with one row per partition that is broadcast.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    low_bits = (1 << 33) - 1
    ranged = cut(
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(low_bits)))
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_pid")
        .agg(F.count("*").alias("_cnt"))
        .withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
        .select("_pid", "_offset")
    )
    # One row per partition: bounded by the partition count, not by the data.
    positioned = ranged.join(F.broadcast(offsets), "_pid")
    return positioned.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long")).drop(
        "_pid", "_local", "_offset"
    )


def running_totals(df: DataFrame, keys: list[str], order: list, amount: Column, name: str, partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = sum of ``amount`` over the rows of its group up to this one in ``order``.

    With an amount of one this numbers the rows. Groups are split like those of
    :func:`kth_smallest`: rows are range-partitioned on ``keys`` and ``order``
    and added up chunk by chunk; a chunk starts from the sums of the chunks of
    its group before it. ``keys`` must not be null, and ``order`` must leave no ties.
    """
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut(
        df.withColumn("_amount", amount).repartitionByRange(n_parts, *keys, *order).withColumn("_pid", F.spark_partition_id())
    )
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    chunks = ranged.groupBy(*keys, "_pid").agg(F.sum("_amount").alias("_sum"))
    starts = chunks.select(*keys, "_pid", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys, "_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumn("_upto", F.sum("_amount").over(within)).join(starts, [*keys, "_pid"])
    return summed.withColumn(name, (F.col("_start") + F.col("_upto")).cast("long")).drop("_amount", "_pid", "_upto", "_start")
