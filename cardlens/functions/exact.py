"""Exact rounding of rates and means.

Rates and money are reported rounded half away from zero to two places,
applied once to the exact value.  Rounding a double or a six-place decimal
quotient rounds twice (23 of 160 approved is 14.375 exactly but 14.37 as a
double), so every rounded figure here is computed from integers: counts, and
sums of ``DECIMAL(18,2)`` amounts scaled to cents.  All of it stays inside
Catalyst expressions, so it runs in whole-stage codegen with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def _int(c: Column) -> Column:
    return c.cast(WIDE)


def round_div(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to a whole number, exactly.

    ``num`` and ``den`` are integral (longs or scale-0 decimals); ``den`` must
    be positive.  Null when either side is null or ``den`` is not positive.
    Returns a long.
    """
    n = _int(num)
    d = _int(den)
    mag = F.call_function("div", F.abs(n) * 2 + d, d * 2)
    return F.when(d > 0, F.when(n < 0, -mag).otherwise(mag))


def cents(amount_sum: Column) -> Column:
    """A ``DECIMAL(p,2)`` value as a whole number of cents."""
    return (amount_sum * 100).cast(WIDE)


def from_hundredths(units: Column, precision: int = 10) -> Column:
    """A long count of hundredths as ``DECIMAL(precision,2)``."""
    return (_int(units) * F.lit(0.01).cast("decimal(3,2)")).cast(f"decimal({precision},2)")


def rate(num: Column, den: Column, when_empty: float | None = 0.0) -> Column:
    """``100 * num / den`` rounded to 2 places as ``DECIMAL(10,2)``.

    ``when_empty`` is returned when ``den`` is 0 or null.
    """
    value = from_hundredths(round_div(_int(num) * 10000, den))
    if when_empty is None:
        return value
    return F.coalesce(value, F.lit(when_empty).cast("decimal(10,2)"))


def whole_percent(num: Column, den: Column) -> Column:
    """``100 * num / den`` rounded to a whole number (int), 0 when ``den`` is 0."""
    return F.coalesce(round_div(_int(num) * 100, den), F.lit(0)).cast("int")


def mean_money(amount_sum: Column, amount_count: Column, precision: int = 18) -> Column:
    """Exact mean of money values rounded to cents, null when nothing was counted."""
    return from_hundredths(round_div(cents(amount_sum), amount_count), precision)


def mean_gap(sum_a: Column, n_a: Column, sum_b: Column, n_b: Column) -> Column:
    """``sum_a/n_a - sum_b/n_b`` rounded to cents, computed as one exact fraction."""
    num = cents(sum_a) * _int(n_b) - cents(sum_b) * _int(n_a)
    return from_hundredths(round_div(num, _int(n_a) * _int(n_b)), 18)


def health_hundredths(n: Column, approved: Column, flagged: Column) -> Column:
    """Numerator of the health score in hundredths over denominator ``n``.

    score = 55 + 0.3 * approval_rate - 0.2 * fraud_rate
          = (5500 * n + 3000 * approved - 2000 * flagged) / (100 * n)
    """
    return _int(n) * 5500 + _int(approved) * 3000 - _int(flagged) * 2000


def health_columns(n: Column, approved: Column, flagged: Column) -> list[Column]:
    """``health_score, approval_rate, fraud_rate, status`` from exact counts.

    With ``n`` = 0 the merchant is idle: 55.00, 0.00, 0.00, Poor.  The band
    compares the exact score, so 5 approved of 6 with no fraud is exactly 80
    and Good.
    """
    num = health_hundredths(n, approved, flagged)
    score = F.coalesce(from_hundredths(round_div(num, n)), F.lit(55).cast("decimal(10,2)"))
    d = _int(F.coalesce(n, F.lit(0)))
    status = (
        F.when((d > 0) & (num >= d * 8000), F.lit("Good"))
        .when((d > 0) & (num >= d * 6000), F.lit("Fair"))
        .otherwise(F.lit("Poor"))
    )
    return [
        score.alias("health_score"),
        rate(approved, n).alias("approval_rate"),
        rate(flagged, n).alias("fraud_rate"),
        status.alias("status"),
    ]
