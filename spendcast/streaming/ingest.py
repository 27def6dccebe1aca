"""Continuous ingestion of order lines with whole-stream de-duplication.

A re-delivered copy may arrive at any later point, so a watermark cannot
bound the de-duplication state.  Instead, the sink tables are the state:
every micro-batch writes the lines it accepted to `<table>/batch_id=N/attempt=<id>`,
partitioned by order month, and the next batch drops line_ids already
present.  Copies share their order month, so that check reads only the
order months present in the batch (partition pruning), whatever the table's
size.

Replays are idempotent.  A batch's accepted lines are computed against the
batches before it only, and its output folder is skipped when its commit
marker exists, so a restart that repeats a batch writes nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.sources.storage import run_version
from spendcast.sources.tables import LOG_COLUMNS, ORDER_LINES_SCHEMA, dealt_by_line

NO_MONTH = "none"


def order_month(df: DataFrame) -> DataFrame:
    """Adds the partition column: order month as 'YYYY-MM', 'none' for undated lines."""
    return df.withColumn("order_month", F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit(NO_MONTH)))


def line_stream(spark: SparkSession, source_dir: str, pattern: str = "*.parquet",
                max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Order lines arriving as Parquet files in a folder, read with the declared schema.

    A batch is bounded by files or by bytes, not both.
    """
    reader = spark.readStream.schema(ORDER_LINES_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(source_dir)


def _committed(spark: SparkSession, path: str) -> list[str]:
    """Attempt folders below a path (which may hold wildcards) that left their _SUCCESS marker."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/attempt=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(found.getPath().getParent().toString()) for found in fs.globStatus(pattern) or [])


def read_committed(spark: SparkSession, table: str, schema) -> DataFrame:
    """The rows of one committed attempt of every batch; what a dead attempt left is not read."""
    one_each = {folder.rsplit("/", 1)[0]: folder for folder in _committed(spark, f"{table}/batch_id=*")}
    if not one_each:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*one_each.values())


def accepted_lines(batch: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Lines of a micro-batch not accepted by an earlier batch, one row per line_id."""
    spark = batch.sparkSession
    lines = order_month(dealt_by_line(batch).dropDuplicates(["line_id"]))
    # The batch's order months: at most one per month of history.
    months = [r.order_month for r in lines.select("order_month").distinct().collect()]
    earlier = (
        read_committed(spark, table, "line_id bigint, order_month string, batch_id bigint")
        .where(F.col("order_month").isin(months) & (F.col("batch_id") < F.lit(batch_id)))
        .select("order_month", "line_id")
    )
    return lines.join(earlier, ["order_month", "line_id"], "left_anti")


def write_batch_once(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write one batch's output unless an earlier attempt already committed it.

    Each attempt writes its own `attempt=<id>` folder, so nothing is ever
    overwritten.  An attempt that died while committing may leave some of its
    files in place, but no _SUCCESS marker, and `read_committed` passes it over.
    """
    if _committed(df.sparkSession, path):
        return
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{path}/attempt={run_version()}")


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True, processing_time: str | None = None):
    """Start a foreachBatch query; with `available_now`, process what has arrived and stop."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest(spark: SparkSession, source_dir: str, table: str, checkpoint: str, pattern: str = "*.parquet",
           max_files_per_trigger: int | None = None, available_now: bool = True,
           max_bytes_per_trigger: int | None = None):
    """Append every newly arriving line to the log table, dropping re-delivered copies."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted = accepted_lines(batch, table, batch_id)
        write_batch_once(accepted.select(*LOG_COLUMNS, "order_month"), f"{table}/batch_id={batch_id}", "order_month")

    stream = line_stream(spark, source_dir, pattern, max_files_per_trigger, max_bytes_per_trigger)
    return run_stream(stream, handle, checkpoint, available_now)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The ingested log: the eleven log columns, one row per line_id."""
    return read_committed(spark, table, ORDER_LINES_SCHEMA).select(*LOG_COLUMNS)
