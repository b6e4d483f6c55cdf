"""Run one job from the command line.

    python -m voltlake telemetry.daily_substation_load /data/utility --out /lake/gold/daily_load
    spark-submit --py-files voltlake.zip -m voltlake assets.meter_lineage /data/utility

The job is ``<plans module>.<function>`` taking ``(spark, source_dir)``.  Its
result is written as Parquet to ``--out`` (overwritten), or counted when no
output is given.  The Spark session comes from the submitting environment.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession


def resolve(job: str):
    """The job function named ``module.function`` in ``voltlake.plans``."""
    module_name, _, func_name = job.rpartition(".")
    if not module_name:
        raise SystemExit(f"job must look like module.function, got {job!r}")
    module = importlib.import_module(f"voltlake.plans.{module_name}")
    func = getattr(module, func_name, None)
    if not callable(func):
        raise SystemExit(f"no job {func_name!r} in voltlake.plans.{module_name}")
    return func


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="voltlake", description="Run a voltlake job.")
    parser.add_argument("job", help="plans module and function, e.g. telemetry.daily_substation_load")
    parser.add_argument("source_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet (overwrite)")
    args = parser.parse_args(argv)
    func = resolve(args.job)
    spark = SparkSession.builder.appName(f"voltlake {args.job}").getOrCreate()
    result = func(spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
        print(f"{args.job}: written to {args.out}")
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
