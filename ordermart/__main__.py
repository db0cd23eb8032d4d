"""Command line: run one job over a source folder.

    python -m ordermart --list
    python -m ordermart revenue_by_state_category_year /data/orders --show 20
    python -m ordermart monthly_revenue /data/orders --output /data/reports/monthly_revenue

The SparkSession comes from the environment (``spark-submit`` options or
``spark-defaults.conf``); the job sets no configuration of its own.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ordermart import runs
from ordermart.sources.store import STORE_SETTING


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(runs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == runs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ordermart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding the input Parquet tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--output", help="write the result as Parquet to this path (must not exist)")
    parser.add_argument("--store", help="folder of the tables that jobs write and later jobs read (default: a fresh one)")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.source_dir:
        parser.error("give a job from --list and a source folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ordermart-{args.job}").getOrCreate()
    if args.store:
        spark.conf.set(STORE_SETTING, args.store)
    result = getattr(runs, args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("error").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
