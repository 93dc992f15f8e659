"""Command line: run one job over a folder of tables.

    python -m campuslens <job> <tables folder> [--out <folder>] [--format parquet|json|csv] [--show N]

``<job>`` is a function name of :mod:`campuslens.plans.jobs` without the
``_job`` suffix (``python -m campuslens --list`` prints them).  The result is
written to ``--out`` when given, else its first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from campuslens.plans import jobs


def available() -> list[str]:
    return sorted(n[: -len("_job")] for n in dir(jobs) if n.endswith("_job"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="campuslens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(available()))
        return 0
    if args.job not in available() or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    spark = SparkSession.builder.appName(f"campuslens-{args.job}").getOrCreate()
    df = getattr(jobs, f"{args.job}_job")(spark, args.tables)
    if args.out:
        df.write.mode("overwrite").format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
