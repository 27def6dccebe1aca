"""Run one job from the command line and write its result.

    python -m spendcast <job> <data_dir> <output_path> [--month 2011-12] [--format parquet]

The job name is any public function of the `spendcast.jobs` modules taking
(spark, data_dir).  The session is created with the settings given through
`spark-submit` or the environment; nothing here starts a cluster.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

JOB_MODULES = ("lines", "customers", "labels", "evaluation", "features", "models", "streams")


def find_job(name: str):
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"spendcast.jobs.{module_name}")
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="spendcast")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--month", default=None)
    parser.add_argument("--format", default="parquet")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"spendcast-{args.job}").getOrCreate()
    job = find_job(args.job)
    kwargs = {"month": args.month} if args.month else {}
    job(spark, args.data_dir, **kwargs).write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
