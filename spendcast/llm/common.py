"""Reading the corpus tables and keeping intermediates in shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from spendcast.sources.storage import checkpoint_dir, write_scratch

#: The words of a text: runs of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


#: Texts handed to Python at once.  Rows are whole texts, so Spark's default of 10,000 is a lot.
BATCH_ROWS = 1000


def in_small_batches(df: DataFrame) -> DataFrame:
    """`df`, after telling its session to hand Python only a few rows at once."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return df


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name in the storage that driver and executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


class Scratch:
    """Intermediates of one computation, which it removes once nothing reads them any more."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.made: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` to a new folder in shared storage and read it back."""
        path = scratch_path(self.spark, name)
        self.made.append((write_scratch(df, path), path))
        return self.made[-1][0]

    def remove(self, *tables: DataFrame) -> None:
        """Delete the folders of tables that `store` returned; without any, all of them."""
        for df, path in [m for m in self.made if not tables or any(m[0] is t for t in tables)]:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
            self.made = [m for m in self.made if m[0] is not df]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate once and read it back.

    Later readers load only the columns they need, a lost executor costs no
    recomputation, and values such as partition numbers stay as first written.
    """
    return write_scratch(df, scratch_path(df.sparkSession, name))
