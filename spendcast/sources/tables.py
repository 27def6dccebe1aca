"""Declared schemas and readers for the input tables.

Nothing is inferred: every reader passes its schema, so a drifting file fails
loudly instead of silently changing types.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.sources.csv_records import read_records
from spendcast.sources.storage import checkpointed

MONEY = T.DecimalType(18, 2)

ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("price", MONEY),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("total", MONEY),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
LOG_COLUMNS = [f.name for f in ORDER_LINES_SCHEMA.fields]

SCORING_TEMPLATE_SCHEMA = T.StructType([T.StructField("customer_id", T.LongType())])

FOLD_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("run_name", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("split", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
    ]
)

PRODUCT_RULES_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

# Stock codes whose amount is not customer spend (test, padding and adjustment
# lines), and the postage product that marks shipped orders.
SPECIAL_CODES = ("TEST", "TEST001", "TEST002", "PADS", "ADJUST", "ADJUST2", "SP1002")
POSTAGE_CODE = "POST"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """The order-line log exactly as delivered, re-delivered copies included."""
    return spark.read.schema(ORDER_LINES_SCHEMA).parquet(path)


#: Lines that one task compares while copies are collapsed, about.
TASK_LINES = 500_000


def dealt_by_line(lines: DataFrame) -> DataFrame:
    """`lines` with all copies of a line in one partition, and no more of them in each for a longer log."""
    parts = lines.count() // TASK_LINES + 1
    if parts <= lines.sparkSession.sparkContext.defaultParallelism:
        return lines.repartition("line_id")
    # Spark would merge partitions up to a size in bytes, in which the lines of a long log are many
    return lines.repartition(parts, "line_id")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Collapse re-delivered copies.

    Copies repeat every column, so a distinct over the selected columns
    (which always include line_id) equals one row per line_id.  Grouping on
    every column lets Catalyst push later filters below the de-duplication
    into the scan.  Few lines have copies, so lines are dealt by line_id first:
    a task then remembers the lines of one shuffle partition, not those of a
    whole file split, which compresses far better than lines in memory.
    """
    if "line_id" not in lines.columns:
        raise ValueError("de-duplication needs the line_id column")
    return dealt_by_line(lines).distinct()


def read_log(
    spark: SparkSession,
    data_dir: str,
    columns: Iterable[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """The log: one row per line_id, with only the columns a job needs.

    `where` is applied before de-duplication so it reaches the Parquet scan.
    """
    cols = list(columns) if columns is not None else list(LOG_COLUMNS)
    if "line_id" not in cols:
        cols = ["line_id", *cols]
    raw = read_order_lines(spark, table_path(data_dir, "order_lines")).select(*cols)
    if where is not None:
        raw = raw.where(where)
    return distinct_lines(raw)


def read_transactions_csv(spark: SparkSession, path: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """A headered CSV export of the order-line log, read with the declared schema.

    A file without a line_id column gets one from the split's number and the
    row's position in the split: unique in one read, and the same in the next
    while the files and the split size stay the same.
    """
    header = spark.read.option("header", "true").csv(path).columns
    fields = [f for f in ORDER_LINES_SCHEMA.fields if f.name in header]
    schema = T.StructType([T.StructField(c, next((f.dataType for f in fields if f.name == c), T.StringType())) for c in header])
    df = (
        spark.read.option("header", "true").option("escape", '"').option("timestampNTZFormat", timestamp_format)
        .schema(schema).csv(path)
    )
    if "line_id" not in header:
        df = df.withColumn("line_id", F.monotonically_increasing_id())
    missing = [f.name for f in ORDER_LINES_SCHEMA.fields if f.name not in df.columns]
    for name in missing:
        df = df.withColumn(name, F.lit(None).cast(ORDER_LINES_SCHEMA[name].dataType))
    return df.select(*LOG_COLUMNS)


#: Stands for an empty quoted field while a record is parsed, where an unquoted one means null.
_EMPTY = "\ue000"


def read_csv_export(spark: SparkSession, path: str, timestamp_format: str | None = None) -> tuple[DataFrame, DataFrame]:
    """A headered CSV export of the order-line log: its readable records, and the others.

    Readable records have `row_index`, their place among all records from 0 on, and the
    columns of the log that the header names, with declared types.  A record with a
    value of another type, or with too few or too many fields, is set aside with its
    `row_index` and `record`, the original text.  Unquoted empty fields are null,
    quoted ones are empty text.
    """
    header = spark.read.option("header", "true").option("escape", '"').csv(path).columns
    known = [name for name in ORDER_LINES_SCHEMA.names if name in header]
    fields = [ORDER_LINES_SCHEMA[name] if name in known else T.StructField(name, T.StringType()) for name in header]
    schema = T.StructType([*fields, T.StructField("_unreadable", T.StringType())])
    options = {"escape": '"', "multiLine": "true", "nullValue": "", "emptyValue": _EMPTY, "columnNameOfCorruptRecord": "_unreadable"}
    if timestamp_format:
        options["timestampNTZFormat"] = timestamp_format
    columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema)
    parsed = read_records(spark, path).select("row_index", "record", F.from_csv("record", columns, options).alias("_line"))
    unreadable = F.col("_line").isNull() | F.col("_line._unreadable").isNotNull()
    value = lambda name: F.when(F.col(f"_line.{name}") == _EMPTY, "").otherwise(F.col(f"_line.{name}")) if schema[name].dataType == T.StringType() else F.col(f"_line.{name}")
    # A readable record is stored as its values alone, an unreadable one as its text alone.
    records = checkpointed(parsed.select(
        "row_index", unreadable.alias("_apart"), F.when(unreadable, F.col("record")).alias("record"), *[F.when(~unreadable, value(name)).alias(name) for name in known]
    ))
    return records.where("NOT _apart").select("row_index", *known), records.where("_apart").select("row_index", "record")


def read_scoring_template(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SCORING_TEMPLATE_SCHEMA).parquet(table_path(data_dir, "scoring_template"))


def read_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FOLD_SCORES_SCHEMA).parquet(table_path(data_dir, "fold_scores"))


def read_product_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PRODUCT_RULES_SCHEMA).parquet(table_path(data_dir, "product_rules"))
