"""Run a cardlens job from the command line.

    python -m cardlens <job> --tables DIR --out PATH [--format parquet|json|csv] [--deduplicated]
                           [--set NAME=VALUE ...]
    python -m cardlens --list

Jobs are the functions of :mod:`cardlens.jobs`.  The result is written to
``--out`` (replacing what is there); dashboards written as JSON keep null
fields.  ``--deduplicated`` reads tables produced by the ingest job without
de-duplicating authorizations again.  ``--set`` gives a parameter of the job,
for example ``--set start=2025-07-01 --set fraud=5``; ``none`` leaves it open.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from cardlens import jobs

NOT_JOBS = {"tables", "output_folder"}


def parameter(text: str) -> tuple[str, object]:
    """``name=value`` with the value as none, a number, a date or text, whichever it reads as."""
    name, _, value = text.partition("=")
    if value.lower() == "none":
        return name, None
    for kind in (int, float, dt.date.fromisoformat):
        try:
            return name, kind(value)
        except ValueError:
            pass
    return name, value


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and name not in NOT_JOBS and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardlens", description="Run a merchant payment analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder holding <table>.parquet for each payment table")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--deduplicated", action="store_true", help="authorizations already hold one row per auth_id")
    parser.add_argument("--set", action="append", default=[], type=parameter, metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument(
        "--keep-settings", action="store_true", help="keep the session's SQL settings instead of sizing them to the input"
    )
    args = parser.parse_args(argv)

    table = available()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.tables or not args.out:
        parser.error("give a known job, --tables and --out")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cardlens-{args.job}").getOrCreate()
    if not args.keep_settings:
        from cardlens.session import apply_scale_settings

        apply_scale_settings(spark, args.tables)
    if args.deduplicated:
        spark.conf.set(jobs.DEDUPLICATED_CONF, "true")
    from cardlens.functions.lineage import drop_intermediates

    try:
        df = table[args.job](spark, args.tables, **dict(args.set))
        writer = df.write.mode("overwrite")
        if args.format == "json":
            writer = writer.option("ignoreNullFields", "false")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    finally:
        drop_intermediates(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
