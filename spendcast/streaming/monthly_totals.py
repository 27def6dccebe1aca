"""Per-customer monthly net spend kept up to date as lines arrive, late lines included.

Each micro-batch accepts its new lines (re-delivered copies dropped against
earlier batches, as in the ingest job), aggregates them per customer and
month, and writes those partial sums as the batch's delta.  The current
totals are the sum of all deltas, so a line arriving months late simply adds
to its own month; nothing is dropped for lateness.  Per-batch outputs are
written once, which makes replays after a stop idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.columns import month_bucket
from spendcast.streaming.ingest import accepted_lines, line_stream, read_committed, run_stream, write_batch_once


def track(spark: SparkSession, source_dir: str, state: str, checkpoint: str, pattern: str = "*.parquet",
          max_files_per_trigger: int | None = None, available_now: bool = True,
          max_bytes_per_trigger: int | None = None):
    """Run the monthly-totals stream; `state` holds the accepted line ids and the deltas."""
    seen, deltas = f"{state}/seen", f"{state}/deltas"

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted = accepted_lines(batch.select("line_id", "customer_id", "order_date", "total"), seen, batch_id).persist()
        delta = (
            accepted.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("customer_id", month_bucket(F.col("order_date")).alias("period"))
            .agg(F.sum("total").alias("total"), F.count(F.lit(1)).alias("n_lines"))
        )
        write_batch_once(delta, f"{deltas}/batch_id={batch_id}")
        write_batch_once(accepted.select("line_id", "order_month"), f"{seen}/batch_id={batch_id}", "order_month")
        accepted.unpersist()

    stream = line_stream(spark, source_dir, pattern, max_files_per_trigger, max_bytes_per_trigger)
    return run_stream(stream, handle, checkpoint, available_now)


def current_totals(spark: SparkSession, state: str) -> DataFrame:
    """Monthly net spend and distinct line count per customer, from all committed deltas."""
    deltas = f"{state}/deltas"
    return (
        read_committed(spark, deltas, "customer_id bigint, period date, total decimal(28,2), n_lines bigint")
        .groupBy("customer_id", "period")
        .agg(F.sum("total").cast("decimal(28,2)").alias("total"), F.sum("n_lines").cast("bigint").alias("n_lines"))
    )
