"""Reference SQL statements kept beside the operators they check.

Each ``<job name>.sql`` file next to an operator module states in DuckDB SQL
what that job returns, over views named after the payment tables.  A
``<job name>.rows.sql`` file states only the fixed columns of a job whose
output also carries free-worded text or nested lists.  The test suite runs
them against the same Parquet files and compares results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def oracle_statements() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every job that has a reference statement."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql")) if not p.name.endswith(".rows.sql")}


def row_statements() -> dict[str, str]:
    """Job name -> DuckDB SQL stating the fixed columns of a job whose rows also
    carry free-worded text (or nested lists, flattened one item per row)."""
    return {p.name.removesuffix(".rows.sql"): p.read_text() for p in sorted(_ROOT.rglob("*.rows.sql"))}
