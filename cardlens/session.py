"""Session settings sized to the input.

Spark's defaults (200 shuffle partitions, 128 MB file splits) fit tens of
gigabytes.  At tens or hundreds of terabytes the shuffle partitions must grow
with the data so that each reducer's share fits in executor memory, while
adaptive execution coalesces the small ones and splits skewed ones (one
merchant may hold a third of all rows).
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MiB = 1 << 20
GiB = 1 << 30


def scale_settings(input_bytes: int, shuffle_bytes_per_partition: int = 2 * GiB) -> dict[str, str]:
    """SQL settings for a job reading about ``input_bytes`` of Parquet.

    * ``spark.sql.shuffle.partitions``: one partition per
      ``shuffle_bytes_per_partition`` of input (at least 200); compressed columnar input expands in shuffles, and
      adaptive execution coalesces partitions that end up small.
    * ``spark.sql.files.maxPartitionBytes``: 512 MB splits, so a 100 TB scan
      is about 200,000 tasks rather than 800,000.
    * adaptive skew-join handling and runtime Bloom filters on.
    """
    partitions = max(200, math.ceil(input_bytes / shuffle_bytes_per_partition))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * MiB),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * MiB),
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(512 * MiB),
    }


def input_size(spark: SparkSession, path: str) -> int:
    """Bytes under ``path`` (a metadata call to the file system; no data is read)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def apply_scale_settings(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Size the session's SQL settings to the tables in ``tables_dir``; returns what was set."""
    settings = scale_settings(input_size(spark, tables_dir))
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
