"""Cutting lineage on shared storage.

Two uses: an intermediate that several branches of one plan must see
identically (the range-partitioned chunks of an order statistic), and an
expensive intermediate that many results read (the de-duplicated
authorizations behind a dashboard).  Both are written under the folder the
cluster names in ``spark.checkpoint.dir``, so they survive the loss of the
executors that computed them and are computed once.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Taken from the SparkContext or ``spark.checkpoint.dir``.  When neither is
    set, a local-mode session gets a folder in the system temporary
    directory; any other session must configure ``spark.checkpoint.dir`` on
    shared storage.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="cardlens-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


# Folders written by this process, per application, so they can be removed
# once the results that read them have been written.
_CREATED: dict[str, list[str]] = {}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on whichever file system it names."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on whichever file system it names."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in the folder ``path``."""
    fs, hpath = _file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and from its root, the same from any working directory."""
    fs, hpath = _file_system(spark, path)
    return fs.makeQualified(hpath).toString()


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def as_table(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint folder and read back.

    Readers of the result get column pruning and filter pushdown on the
    written files (a checkpoint stores whole rows), and the lineage is cut:
    a lost executor costs a re-read, not a recomputation. With ``by``, a column
    of few values, readers that filter on it open only the files they need.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "tables", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path, partitionBy=by)
    _CREATED.setdefault(spark.sparkContext.applicationId, []).append(path)
    return spark.read.schema(df.schema).parquet(path)


def cut(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """``df`` computed once and stored under the checkpoint folder; later plans read it."""
    return as_table(df, name)


def share(df: DataFrame) -> DataFrame:
    """``df`` for several consumers in one plan, computed once.

    It is written to a new folder each time. (Data that Spark caches would also
    serve later plans over the same paths, even after their files changed.)
    """
    return as_table(df, "shared")


def drop_intermediates(spark: SparkSession) -> int:
    """Remove the folders :func:`as_table` wrote in this application; returns how many.

    Call it after the results that read them have been written.
    """
    paths = _CREATED.pop(spark.sparkContext.applicationId, [])
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(conf).delete(hpath, True)
    return len(paths)


def work_folder(spark: SparkSession, job: str, key: str) -> str:
    """A stable folder for a job's state under the configured checkpoint folder.

    It depends only on the job and ``key`` (for example the input location),
    not on the application, so a job started again in a new application
    resumes from what it stored.  (The SparkContext's own checkpoint folder
    carries a per-application subfolder, so its parent is used.)
    """
    import hashlib

    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured or os.path.dirname(checkpoint_root(spark).rstrip("/"))
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    return os.path.join(root, "cardlens-state", job, digest)
