"""Command line: run a job over a folder of landed tables.

    python -m meterlake list
    python -m meterlake run regional_performance --data /data/landed [--out /lake/reports/perf]
    python -m meterlake run silver_clean --data /data/landed --lake /lake --prefix electricity
    python -m meterlake refresh --uploads /landing/csv --lake /lake --prefix electricity

``run`` shows the first rows of the result, or writes it as Parquet with
``--out``; jobs that publish a layer replace its tables in the lake given with
``--lake``.  ``refresh`` parses CSV upload files into bronze, silver, gold and the
analytics views under ``--lake`` and prints the layer counts and the regional
performance view.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from meterlake import jobs
from meterlake.plans import medallion
from meterlake.plans.lake import Lake
from meterlake.sources import csv_uploads, sinks


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meterlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("--data", required=True, help="folder holding the landed Parquet tables")
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    run.add_argument("--rows", type=int, default=20)
    run.add_argument("--lake", help="lake root whose tables a publishing job replaces")
    run.add_argument("--prefix", default="electricity", help="catalog namespace prefix in that lake")
    refresh = sub.add_parser("refresh", help="full refresh from CSV upload files")
    refresh.add_argument("--uploads", required=True, help="folder of CSV upload files")
    refresh.add_argument("--lake", required=True, help="lake root for the layer tables")
    refresh.add_argument("--prefix", default="electricity", help="catalog namespace prefix")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    options = {}
    if args.command == "run" and args.lake:
        if "lake" not in inspect.signature(getattr(jobs, args.job)).parameters:
            parser.error(f"{args.job} does not publish to a lake")
        options["lake"] = Lake(args.lake, args.prefix)
    spark = SparkSession.builder.appName(f"meterlake-{args.command}").getOrCreate()
    if args.command == "run":
        df = getattr(jobs, args.job)(spark, args.data, **options)
        if args.out:
            sinks.parquet_sink(df, args.out)
        else:
            df.show(args.rows, truncate=False)
        return 0
    lines = csv_uploads.read_upload_files(spark, args.uploads)
    lake = Lake(args.lake, args.prefix)
    medallion.full_refresh(spark, lines, lake).show(truncate=False)
    spark.table(lake.table(medallion.GOLD, "regional_performance")).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
