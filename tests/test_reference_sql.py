"""Every job that has a reference SQL statement returns exactly its rows."""

import pytest

from cardlens import jobs
from cardlens.oracles import oracle_statements

from compare import diff, duck, rows_of_duck, rows_of_spark

STATEMENTS = oracle_statements()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    tables_dir = data_root / scale
    df = getattr(jobs, name)(spark, str(tables_dir))
    cols, got = rows_of_spark(df)
    want = rows_of_duck(duck(tables_dir), STATEMENTS[name], cols)
    assert len(got) == len(want), f"{name}: {len(got)} rows vs {len(want)}\n{diff(got, want)}"
    assert got == want, f"{name}:\n{diff(got, want)}"
