"""Text helpers expressed as Catalyst expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word starts after any character that is not a letter, a digit or an underscore.
_WORD_START = r"(?<=[^\p{L}\p{N}_])"


def title_label(c: Column) -> Column:
    """Readable label of a snake_case code.

    Underscores become spaces, then the first character and every character
    following one that is not a letter, digit or underscore is upper-cased;
    other characters keep their case ('ATM_skimming' -> 'ATM Skimming').
    Unlike ``initcap`` it never lower-cases.
    """
    spaced = F.regexp_replace(c, "_", " ")
    pieces = F.split(spaced, _WORD_START)
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(capped, ""))


def is_blank(c: Column) -> Column:
    """Null or empty text."""
    return c.isNull() | (c == F.lit(""))


def two_places(c: Column) -> Column:
    """A decimal or double figure as plain text with exactly two places ('14.38', '-0.50')."""
    return c.cast("decimal(38,2)").cast("string")


def whole_text(c: Column) -> Column:
    """A figure rounded half away from zero to a whole number, as text."""
    return F.round(c.cast("double"), 0).cast("long").cast("string")
