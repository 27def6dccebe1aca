"""Streaming jobs over the order-line table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.jobs.common import job_output
from spendcast.jobs.customers import PERIOD_TOTALS_SQL
from spendcast.jobs.lines import LOAD_ORDER_LINES_SQL
from spendcast.sources.storage import is_folder
from spendcast.streaming import ingest, monthly_totals


def _source(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Folder and file pattern of the order lines, kept as a folder of part files or as one file."""
    path = f"{data_dir}/order_lines.parquet"
    return (path, "*.parquet") if is_folder(spark, path) else (data_dir, "order_lines.parquet")


def streaming_log_ingest(spark: SparkSession, data_dir: str, max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Stream the folder's order lines into the log table; rerunning resumes where it stopped."""
    out = job_output(spark, data_dir, "streaming_log_ingest")
    folder, pattern = _source(spark, data_dir)
    ingest.ingest(spark, folder, f"{out}/log", f"{out}/_checkpoint", pattern, max_bytes_per_trigger=max_bytes_per_trigger)
    return ingest.read_ingested(spark, f"{out}/log")


STREAMING_LOG_INGEST_SQL = LOAD_ORDER_LINES_SQL


def streaming_monthly_totals(spark: SparkSession, data_dir: str, max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Stream the folder's order lines into per-customer monthly totals; state survives restarts."""
    out = job_output(spark, data_dir, "streaming_monthly_totals")
    folder, pattern = _source(spark, data_dir)
    monthly_totals.track(spark, folder, f"{out}/state", f"{out}/_checkpoint", pattern, max_bytes_per_trigger=max_bytes_per_trigger)
    return monthly_totals.current_totals(spark, f"{out}/state")


STREAMING_MONTHLY_TOTALS_SQL = (
    "SELECT customer_id, period, total, n_lines FROM (" + PERIOD_TOTALS_SQL + ")"
)
