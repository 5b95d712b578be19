"""Loading the payment tables.

``load_tables`` returns a :class:`PaymentTables` bundle whose members are
lazy DataFrames cast to the declared schemas.  Nothing is read until an
action runs, so a job that only needs two tables only scans two tables, and
the casts are no-ops that Catalyst removes when the files already carry the
declared types (keeping filter pushdown and column pruning intact).
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.functions.lineage import path_exists
from cardlens.session import input_size
from cardlens.sources.schemas import TABLES


# Month partition column (first day of the sale's month) of authorizations
# written by the ingest job; kept on load so that date filters prune whole
# partitions.
DATE_PARTITION = "transaction_month"


# Stored bytes of authorizations for each partition in which they are de-duplicated: some
# 800,000 rows, which need a few hundred MB of a task's memory. Up to FEW_PARTS partitions,
# Spark's own choice keeps tasks as small.
BYTES_PER_PART = 16 << 20
FEW_PARTS = 8


def parts_for(size: int) -> int | None:
    """Number of partitions for ``size`` stored bytes of authorizations; None leaves it to Spark."""
    parts = math.ceil(size / BYTES_PER_PART)
    return parts if parts > FEW_PARTS else None


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order with declared types
    (plus the date partition column when the files are partitioned by it)."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    if DATE_PARTITION in df.columns and DATE_PARTITION not in schema.names:
        cols.append(F.col(DATE_PARTITION).cast("date").alias(DATE_PARTITION))
    return df.select(*cols)


def read_table(
    spark: SparkSession,
    location: str,
    name: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read one payment table from a folder of files or a JDBC source.

    ``fmt`` is any Spark file format (``parquet``, ``orc``, ``json``, ``csv``)
    or ``jdbc``.  For files, ``location`` is the folder that holds
    ``<name>.<fmt>``; for JDBC it is the connection URL and ``options`` carries
    credentials and, for parallel reads, ``partitionColumn``/``lowerBound``/
    ``upperBound``/``numPartitions``.
    """
    schema = TABLES[name]
    opts = dict(options or {})
    if fmt == "jdbc":
        reader = spark.read.format("jdbc").option("url", location).option("dbtable", name)
        df = reader.options(**opts).load()
        # JDBC drivers upper-case or otherwise rename columns; match by name, ignoring case.
        by_lower = {c.lower(): c for c in df.columns}
        df = df.select(*[F.col(by_lower[f.name.lower()]).alias(f.name) for f in schema.fields])
        return conform(df, schema)
    path = os.path.join(location, f"{name}.{fmt}")
    reader = spark.read.format(fmt).options(**opts)
    if fmt in ("json", "csv"):
        reader = reader.schema(schema)
    return conform(reader.load(path), schema)


TABLE_FIELDS = {
    "merchants": "merchants",
    "auths": "authorization_transactions",
    "frauds": "fraud_events",
    "settlements": "settlement_transactions",
    "requests": "agent_requests",
    "questions": "assistant_questions",
    "blocked": "blocked_authorizations",
}


class PaymentTables:
    """The payment tables as lazy DataFrames.

    A member is created on first use, so a job that only needs two tables
    only touches two tables.  :meth:`replace` returns a copy with some
    members swapped, for running the same operators over a filtered,
    de-duplicated or streamed slice of the data.
    """

    def __init__(
        self,
        merchants: DataFrame | None = None,
        auths: DataFrame | None = None,
        frauds: DataFrame | None = None,
        settlements: DataFrame | None = None,
        requests: DataFrame | None = None,
        questions: DataFrame | None = None,
        blocked: DataFrame | None = None,
        auths_unique: bool = False,
        loader: Callable[[str], DataFrame | None] | None = None,
        auth_parts: int | None = None,
    ):
        given = dict(
            merchants=merchants,
            auths=auths,
            frauds=frauds,
            settlements=settlements,
            requests=requests,
            questions=questions,
            blocked=blocked,
        )
        self._frames = {k: v for k, v in given.items() if v is not None}
        self._loader = loader
        # True when ``auths`` already holds one row per ``auth_id`` (for example
        # after :func:`cardlens.operators.base.with_unique_auths`), so operators
        # skip their own de-duplication and share the caller's.
        self.auths_unique = auths_unique
        # Partitions for de-duplicating ``auths``, in step with their stored size.
        self.auth_parts = auth_parts

    def _get(self, member: str) -> DataFrame | None:
        if member not in self._frames and self._loader is not None:
            self._frames[member] = self._loader(TABLE_FIELDS[member])
        return self._frames.get(member)

    merchants = property(lambda self: self._get("merchants"))
    auths = property(lambda self: self._get("auths"))
    frauds = property(lambda self: self._get("frauds"))
    settlements = property(lambda self: self._get("settlements"))
    requests = property(lambda self: self._get("requests"))
    questions = property(lambda self: self._get("questions"))
    blocked = property(lambda self: self._get("blocked"))

    def replace(self, **changes) -> PaymentTables:
        """A copy with the given members (or ``auths_unique``) replaced."""
        unique = changes.pop("auths_unique", self.auths_unique)
        out = PaymentTables(auths_unique=unique, loader=self._loader, auth_parts=self.auth_parts)
        out._frames = {**self._frames, **changes}
        return out

    @property
    def spark(self) -> SparkSession:
        return self.merchants.sparkSession


def load_tables(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    optional: bool = True,
    deduplicated: bool = False,
) -> PaymentTables:
    """The payment tables found at ``location``, each read when first used.

    Settlements, agent requests, questions and blocked authorizations are
    optional: when their file is absent the member is ``None`` (with ``optional=False`` reading it
    fails instead).  ``deduplicated=True`` declares that authorizations hold
    one row per ``auth_id`` (as the ingest job's clean tables do), so jobs
    skip their de-duplication shuffle.
    """

    def read(name: str) -> DataFrame | None:
        required = name in ("merchants", "authorization_transactions", "fraud_events")
        if fmt != "jdbc" and optional and not required and not path_exists(spark, os.path.join(location, f"{name}.{fmt}")):
            return None
        return read_table(spark, location, name, fmt, options)

    auths = os.path.join(location, f"authorization_transactions.{fmt}")
    parts = parts_for(input_size(spark, auths)) if fmt != "jdbc" and path_exists(spark, auths) else None
    return PaymentTables(loader=read, auths_unique=deduplicated, auth_parts=parts)
