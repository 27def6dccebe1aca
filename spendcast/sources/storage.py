"""Where jobs write, and how they write without losing or doubling rows.

Outputs go under one root folder: the session setting `spark.spendcast.output.dir`,
else a `spendcast` folder in the cluster's shared `spark.checkpoint.dir`.  Only
a local session with neither set gets a fresh private folder, because a
machine-local folder is useless to executors on other hosts.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.spendcast.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local session without one gets its own."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        current = tempfile.mkdtemp(prefix="spendcast-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/spendcast"


def run_version() -> str:
    """A sortable, collision-free version tag for one job run."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def write_new(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Write to a path that must not exist yet, then read the written rows back.

    Reading back returns exactly what was committed and cuts the lineage.
    """
    writer = df.write.mode("errorifexists").format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)
    reader = df.sparkSession.read.format(fmt).schema(df.schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def write_versioned(df: DataFrame, spark: SparkSession, name: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Write one run's output under `<root>/<name>/v=<version>`."""
    return write_new(df, output_path(spark, name, f"v={run_version()}"), fmt, **options)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def write_scratch(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new folder and read it back.

    The shuffle files behind it go at once.  Otherwise they would stay on the
    executors' disks until the driver happens to collect its garbage.
    """
    session, setting = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = session.conf.get(setting)
    session.conf.set(setting, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        session.conf.set(setting, before)
    return session.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a reused intermediate as Parquet in the shared checkpoint folder."""
    return write_scratch(df, f"{checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}")


def checkpointed_in_place(df: DataFrame) -> DataFrame:
    """Like `checkpointed`, for readers that depend on the partitions of `df` and the order of their rows."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
