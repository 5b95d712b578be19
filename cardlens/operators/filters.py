"""Row filters: merchant selection, calendar-date ranges, period presets and
case-insensitive literal search.

Date bounds are turned into literal ``TIMESTAMP_NTZ`` comparisons on the raw
``transaction_time`` column, so they reach the Parquet scan as pushed filters
(row-group skipping) and, on a table partitioned by date, prune partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.sources.tables import DATE_PARTITION

# Period presets offered by the dashboard's date picker, in display order.
PRESETS = ("Today", "7d", "30d", "90d", "YTD", "All Time")
# Days before ``as_of`` at which the rolling presets start.
PRESET_DAYS = {"Today": 0, "7d": 7, "30d": 30, "90d": 90}


def _as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def for_merchants(df: DataFrame, ids: Iterable[int] | DataFrame | None = None, column: str = "merchant_id") -> DataFrame:
    """Keep rows whose merchant is in ``ids``; ``None`` keeps every row.

    ``ids`` is a list of integers (0 and negative ids are ordinary values) or
    a DataFrame with a ``merchant_id`` column, which is applied as a left semi
    join so that a long id list is never shipped through the driver.
    """
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col("merchant_id").cast("long").alias(column)).where(F.col(column).isNotNull())
        return df.join(keys, column, "left_semi")
    values = []
    for i in ids:
        if isinstance(i, bool) or not isinstance(i, int):
            raise TypeError(f"merchant ids must be integers, got {i!r}")
        values.append(i)
    if not values:
        return df.limit(0)
    return df.where(F.col(column).isin(sorted(set(values))))


def period_bounds(preset: str, as_of: dt.date | str) -> tuple[dt.date | None, dt.date | None]:
    """First and last calendar date of a preset ending on ``as_of``; ``(None, None)`` for All Time."""
    end = _as_date(as_of)
    if preset == "All Time":
        return None, None
    if preset in PRESET_DAYS:
        return end - dt.timedelta(days=PRESET_DAYS[preset]), end
    if preset == "YTD":
        return dt.date(end.year, 1, 1), end
    raise ValueError(f"unknown period preset {preset!r}; expected one of {PRESETS}")


def date_window(start: dt.date | str | None, end: dt.date | str | None, column: str = "transaction_time") -> Column:
    """Predicate for ``start 00:00 <= column < (end + 1 day) 00:00``; open ends are unbounded.

    With both ends open every row passes, null times included; with either
    end set, null times fail the comparison and are dropped.
    """
    start, end = _as_date(start), _as_date(end)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col(column) < F.lit(end + dt.timedelta(days=1)).cast("timestamp_ntz"))
    return cond


def between_dates(df: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None, column: str = "transaction_time") -> DataFrame:
    """Keep rows inside an inclusive calendar-date range whose ends may be open.

    When the rows carry the ingest job's month partition column, the
    covering months are also stated on it, so whole partitions are skipped.
    """
    if start is None and end is None:
        return df
    cond = date_window(start, end, column)
    if DATE_PARTITION in df.columns:
        part = F.col(DATE_PARTITION)
        lo, hi = _as_date(start), _as_date(end)
        if lo is not None:
            cond = cond & (part >= F.lit(lo.replace(day=1)))
        if hi is not None:
            cond = cond & (part <= F.lit(hi.replace(day=1)))
    return df.where(cond)


def in_period(df: DataFrame, preset: str, as_of: dt.date | str, column: str = "transaction_time") -> DataFrame:
    """Keep rows inside a named period preset ending on ``as_of``."""
    start, end = period_bounds(preset, as_of)
    return between_dates(df, start, end, column)


def matches_text(text: str, columns: Sequence[str]) -> Column:
    """Literal, case-insensitive substring test of ``text`` against any of ``columns``.

    A null column counts as empty text; ``%``, ``_`` and ``.`` are ordinary
    characters; empty text matches every row.  White space is kept.
    """
    needle = F.lower(F.lit(text))
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.lower(F.coalesce(F.col(c), F.lit(""))).contains(needle)
    return cond


def search(df: DataFrame, text: str | None, columns: Sequence[str]) -> DataFrame:
    """Keep rows where any of ``columns`` contains ``text`` (see :func:`matches_text`)."""
    if not text:
        return df
    return df.where(matches_text(text, columns))
