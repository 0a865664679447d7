"""Command line: run one job over a source folder and show or store its result.

    python -m tripmart build_marts /data/landing
    python -m tripmart recent_days /data/landing --out /warehouse/reports/recent_days
    python -m tripmart --list

Runs on whatever master and settings the environment gives the Spark session
(spark-submit, spark-defaults.conf); the session must name a shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tripmart.plans import jobs


def job_names() -> list[str]:
    """Public jobs of ``tripmart.plans.jobs`` that take (spark, source_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        sig = inspect.signature(fn)
        if list(sig.parameters)[:2] == ["spark", "source_dir"] and sig.return_annotation == "DataFrame":
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--marts", help="folder that keeps the marts between runs, for jobs that work on stored marts")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.source_dir:
        parser.error("give a job from --list and a source folder")
    if args.marts and "marts" not in inspect.signature(getattr(jobs, args.job)).parameters:
        parser.error(f"{args.job} does not work on stored marts")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tripmart-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.source_dir, **({"marts": args.marts} if args.marts else {}))
    if result is None:
        return 0
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
