"""Helpers shared by the job modules."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.sources.storage import append_table, output_path

RUNS_SCHEMA = "run_name string, params map<string,string>, metrics map<string,double>, version string"


def source_tag(data_dir: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    absolute = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    base = os.path.basename(absolute.rstrip("/")) or "data"
    return f"{base}-{hashlib.sha1(absolute.encode()).hexdigest()[:10]}"


def job_output(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of one job's outputs for one input folder."""
    return output_path(spark, source_tag(data_dir), name)


def append_runs(spark: SparkSession, records: DataFrame, version: str, table: str) -> DataFrame:
    """Append records to a runs table, all with one schema, and return those of this version."""
    append_table(records.select("run_name", "params", "metrics", F.lit(version).alias("version")), table)
    return spark.read.schema(RUNS_SCHEMA).parquet(table).where(F.col("version") == version)


# The log every job reads, as SQL: one row per line_id.
LOG_CTE = "log AS (SELECT DISTINCT * FROM order_lines)"
