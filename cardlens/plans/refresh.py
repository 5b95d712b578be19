"""Folding new authorizations and fraud events into a stored dashboard table.

The store keeps sums (:mod:`cardlens.operators.sums`), not authorizations. Of
every authorization only its id, merchant and hour stay, so that a re-delivered
one counts once and a late fraud event finds its merchant. The first version keeps
them as delivered, which needs no shuffle; copies are removed where rows are counted. A refresh adds up the
new rows, appends their sums, and derives dashboards from the sums of merchants
with new rows. Of merchants that only share a category code with new sales, just
the comparison with their industry and the recommendations are renewed. All other
rows are carried over. Cutoffs and distinct cards stay exact, because the sums
hold every customer.

A version is a folder of each table, written under a name of its own and valid
once a marker of that name lies in ``_commits``. So a refresh that fails leaves no
trace in later results and can be run again, and a repeated batch changes nothing.
After FOLD_AFTER versions the sums are added up into one. One refresh may run at a
time.
"""

from __future__ import annotations

import os
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlens.functions.lineage import as_table, folder_names, path_exists
from cardlens.functions.together import together
from cardlens.operators import base, fraud, industry, rules
from cardlens.operators.sums import Sums, add, add_hours, add_up
from cardlens.plans import dashboard
from cardlens.sources.tables import PaymentTables

FOLD_AFTER = 20
PROFILE = ["merchant_id", "merchant_name", "mcc", "mcc_description"]
SUM_TABLES = ("cards", "hours", "codes", "events")


class DashboardStore:
    """A stored dashboard table under ``folder`` that can be refreshed with new rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._schemas: dict[str, StructType] = {}

    def versions(self) -> list[str]:
        """Names of the committed versions, oldest first."""
        commits = os.path.join(self.folder, "_commits")
        return sorted(folder_names(self.spark, commits)) if path_exists(self.spark, commits) else []

    def current(self) -> DataFrame:
        """The stored dashboard table at the latest committed version."""
        if not (versions := self.versions()):
            raise ValueError(f"no dashboard stored under {self.folder}")
        return self._read("dashboard", versions[-1:])

    def _read(self, table: str, versions: list[str]) -> DataFrame:
        # A known schema saves a look into the files at every read.
        reader = self.spark.read.schema(self._schemas[table]) if table in self._schemas else self.spark.read
        rows = reader.parquet(*[os.path.join(self.folder, table, v) for v in versions])
        self._schemas[table] = rows.schema
        return rows

    def _write(self, table: str, version: str, rows: DataFrame) -> None:
        rows.write.parquet(os.path.join(self.folder, table, version))

    def _sums(self, versions: list[str]) -> Sums:
        """Sums of all versions, in several rows for what several of them added to."""
        start = max(i for i, v in enumerate(versions) if v.endswith("-whole"))
        return Sums(*[self._read(table, versions[start:]) for table in SUM_TABLES])

    def _commit(self, version: str, merchants: DataFrame, auths: DataFrame, frauds: DataFrame, board: DataFrame) -> DataFrame:
        hour = F.hour("transaction_time").cast("int").alias("hour")
        together(
            lambda: self._write("dashboard", version, board),
            lambda: self._write("auths", version, auths.select("auth_id", "merchant_id", hour)),
            lambda: self._write("frauds", version, frauds.select("fraud_id", "auth_id", "fraud_type", "risk_score")),
            lambda: self._write("merchants", version, merchants.select(*PROFILE)),
        )
        self._write("_commits", version, self.spark.range(0))
        return self.current()

    def initialize(self, merchants: DataFrame, auths: DataFrame, frauds: DataFrame) -> DataFrame:
        """Store the dashboards of the given data as the first version."""
        if self.versions():
            raise ValueError(f"{self.folder} already holds a dashboard")
        version = _name(0, whole=True)
        t = PaymentTables(merchants=merchants, auths=auths, frauds=frauds.dropDuplicates(["fraud_id"]))
        self._write_sums(version, add_up(t))
        board = dashboard.merchant_dashboards(t, sums=self._sums([version]))
        return self._commit(version, merchants, auths, t.frauds, board)

    def refresh(self, merchants: DataFrame, new_auths: DataFrame, new_frauds: DataFrame) -> DataFrame:
        """Fold new rows into the store; returns the dashboard table after the refresh."""
        versions = self.versions()
        if not versions:
            return self.initialize(merchants, new_auths, new_frauds)
        known, events = self._read("auths", versions), self._read("frauds", versions)
        auths, frauds, renamed = together(
            lambda: _unseen(base.unique_auths(new_auths), known, "auth_id"),
            lambda: _unseen(new_frauds.dropDuplicates(["fraud_id"]), events, "fraud_id"),
            lambda: self._changed_profiles(merchants, versions),
        )
        if auths.isEmpty() and frauds.isEmpty() and renamed.isEmpty():
            return self.current()

        version = _name(len(versions), whole=False)
        added = self._added(merchants, auths, frauds, known, events)
        self._write_sums(version, added)
        added, sums = Sums(*[self._read(table, [version]) for table in SUM_TABLES]), self._sums([*versions, version])
        if len(versions) % FOLD_AFTER == 0:
            version = _name(len(versions), whole=True)
            self._write_sums(version, _folded(sums))
            sums = self._sums([version])

        changed = added.hours.select("merchant_id").union(added.events.select("merchant_id")).union(renamed).distinct()
        industries, touched = together(lambda: as_table(sums.industries(), "industry-sums"), lambda: as_table(changed, "merchants-with-changes"))
        t = PaymentTables(merchants=merchants, auths=auths, frauds=frauds, auths_unique=True)
        stored = self.current().join(merchants.select("merchant_id"), "merchant_id", "left_semi").join(touched, "merchant_id", "left_anti")
        codes = added.codes.select("mcc").distinct()
        same_code = merchants.join(codes, "mcc", "left_semi").join(touched, "merchant_id", "left_anti").select("merchant_id")
        fresh, carried = together(
            lambda: dashboard.merchant_dashboards(t, touched, industry=industries, sums=_folded(sums, touched)),
            lambda: _compared_again(t, stored, same_code, sums, industries),
        )
        board = fresh.unionByName(carried)
        return self._commit(version, merchants, auths, frauds, board)

    def _write_sums(self, version: str, sums: Sums) -> None:
        together(*[partial(self._write, table, version, getattr(sums, table)) for table in SUM_TABLES])

    def _changed_profiles(self, merchants: DataFrame, versions: list[str]) -> DataFrame:
        """Merchants that are new, have a new name or code, or sell under a code whose description changed."""
        before = PaymentTables(merchants=self._read("merchants", versions[-1:]), auths=None, frauds=None)
        now = PaymentTables(merchants=merchants.select(*PROFILE), auths=None, frauds=None)
        changed = as_table(now.merchants.subtract(before.merchants).union(before.merchants.subtract(now.merchants)), "changed-merchants")
        if changed.isEmpty():
            return changed.select("merchant_id")
        old, new = industry.code_categories(before), industry.code_categories(now)
        codes = new.subtract(old).union(old.subtract(new)).select("mcc")
        sellers = self._sums(versions).codes.join(codes, "mcc", "left_semi").where("merchant_id is not null")
        return changed.select("merchant_id").union(sellers.select("merchant_id")).distinct()

    @staticmethod
    def _added(merchants: DataFrame, auths: DataFrame, frauds: DataFrame, known: DataFrame, events: DataFrame) -> Sums:
        """What new rows add to the sums, also where only the event or only its authorization is new."""
        both = events.unionByName(frauds.select(*events.columns))
        named = PaymentTables(merchants=merchants, auths=auths, frauds=both.join(auths.select("auth_id"), "auth_id", "left_semi"), auths_unique=True)
        new, late = together(
            lambda: add_up(named),
            lambda: as_table(known.join(frauds.select("auth_id"), "auth_id", "left_semi").distinct(), "authorizations-with-late-events"),
        )
        first = late.where("merchant_id is not null").join(events.join(late.select("auth_id"), "auth_id", "left_semi").select("auth_id"), "auth_id", "left_anti")
        flagged = first.groupBy("merchant_id", "hour").agg(F.count("*").alias("flagged"))
        nothing = {f.name: F.lit(None if f.name == "amount_sum" else 0).cast(f.dataType) for f in new.hours.schema if f.name not in flagged.columns}
        return Sums(
            cards=new.cards,
            hours=new.hours.unionByName(flagged.withColumns(nothing)),
            codes=new.codes,
            events=new.events.unionByName(fraud.event_totals(frauds.join(late.select("auth_id", "merchant_id"), "auth_id"))),
        )


def _name(number: int, whole: bool) -> str:
    return f"{number:08d}-{uuid.uuid4().hex}-{'whole' if whole else 'added'}"


def _unseen(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """``rows`` whose key is not known. Only known keys that return are moved, not the whole history."""
    rows = as_table(rows, "new-rows")
    seen = as_table(known.select(key).join(rows.select(key), key, "left_semi"), "seen-before")
    return rows.join(seen, key, "left_anti")


def _folded(sums: Sums, merchants: DataFrame | None = None) -> Sums:
    """One row for each key, of all or of the given merchants."""
    cards, hours, codes, events = [s if merchants is None else s.join(merchants, "merchant_id", "left_semi") for s in (sums.cards, sums.hours, sums.codes, sums.events)]
    cards, hours = together(
        lambda: as_table(add(cards, ["merchant_id", "card_number_masked"]), "cards"),
        lambda: as_table(add_hours(hours, ["merchant_id", "hour"]), "hours"),
    )
    return Sums(
        cards=cards,
        hours=hours,
        codes=add(codes, ["merchant_id", "mcc"]),
        events=add(events, ["merchant_id", "fraud_type"]),
    )


def _compared_again(t: PaymentTables, stored: DataFrame, same_code: DataFrame, sums: Sums, industries: DataFrame) -> DataFrame:
    """``stored`` rows, with new industry figures where merchants share a code with new sales (``same_code``)."""
    ids = as_table(same_code, "merchants-to-compare")
    if ids.isEmpty():
        return stored
    rows = as_table(stored.join(ids, "merchant_id", "left_semi"), "dashboards-to-compare")
    t = t.replace(merchants=t.merchants.join(ids, "merchant_id", "left_semi"))
    totals = Sums(None, sums.hours.join(ids, "merchant_id", "left_semi"), None, None).totals()
    bench = as_table(industry.industry_benchmark(t, industries, totals), "industry-figures")
    figures = rules.Figures(
        pricing=rows.select("merchant_id", "pricing_signal.avg_ticket"),
        benchmark=bench,
        repeat=rows.select("merchant_id", "repeat_analysis.repeat_rate"),
        txn_health=rows.select("merchant_id", "transaction_health.approval_rate"),
    )
    advice = dashboard.recommended(rules.recommendations(t, figures=figures))
    renewed = rows.drop("benchmarks", "recommendations").join(dashboard.benchmarked(bench), "merchant_id", "left").join(advice, "merchant_id", "left")
    return stored.join(ids, "merchant_id", "left_anti").unionByName(renewed)
