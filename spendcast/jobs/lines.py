"""Jobs over single lines of the log: loading, validation, cleaning, filters and per-line columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast import DEFAULT_MONTH
from spendcast.functions.columns import before_month
from spendcast.jobs.common import LOG_CTE, job_output
from spendcast.operators import cleaning, filters, lines, quality
from spendcast.sources import storage
from spendcast.sources.tables import LOG_COLUMNS, ORDER_LINES_SCHEMA, read_csv_export, read_log, read_order_lines, read_product_rules, table_path
from spendcast.streaming.ingest import order_month

# ---------------------------------------------------------------- loading


def load_order_lines(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Read the delivered log with its declared schema and append new lines to the log table.

    Re-delivered copies collapse to one row per line_id; repeated scans (same
    content, new line_id) stay.  The table is partitioned by order month, and
    only line_ids missing from the months present in the delivery are
    appended (copies share their order month, so those partitions are all
    that is read).  A Spark write commits all-or-nothing, so rerunning the
    job, or resuming it after a stop, never writes a line twice.
    """
    table = table or job_output(spark, data_dir, "log")
    delivered = order_month(read_order_lines(spark, table_path(data_dir, "order_lines")).dropDuplicates(["line_id"]))
    if storage.table_exists(spark, table):
        # One value per month of history, so small enough to list.
        months = [r.order_month for r in delivered.select("order_month").distinct().collect()]
        present = read_log_partitions(spark, table).where(F.col("order_month").isin(months)).select("order_month", "line_id")
        delivered = delivered.join(present, ["order_month", "line_id"], "left_anti")
    delivered.select(*LOG_COLUMNS, "order_month").write.mode("append").partitionBy("order_month").parquet(table)
    return read_log_table(spark, table)


def read_log_table(spark: SparkSession, table: str) -> DataFrame:
    """The log table written by load_order_lines: the eleven log columns, one row per line_id."""
    return read_log_partitions(spark, table).select(*LOG_COLUMNS)


def read_log_partitions(spark: SparkSession, table: str) -> DataFrame:
    """The log table with its partition column; empty where a stopped load committed nothing yet."""
    return spark.read.schema(T.StructType([*ORDER_LINES_SCHEMA, T.StructField("order_month", T.StringType())])).parquet(table)


LOAD_ORDER_LINES_SQL = f"WITH {LOG_CTE} SELECT * FROM log"


def import_csv_log(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Import a CSV export of the log and set unreadable records aside.

    Writes both as tables below `out` and returns the imported lines.  Together they
    number the records of the export, each with its position there.
    """
    accepted, rejected = read_csv_export(spark, path)
    out, version = out or job_output(spark, path, "import_csv_log"), storage.run_version()
    storage.write_new(rejected, f"{out}/rejected/v={version}")
    return storage.write_new(accepted, f"{out}/log/v={version}")


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of delivered rows, re-deliveries and suspicious lines; written as a report table."""
    raw = read_order_lines(spark, table_path(data_dir, "order_lines"))
    report = quality.data_quality_report(raw)
    return storage.write_new(report, storage.output_path(spark, "reports", f"quality-{storage.run_version()}"))


DATA_QUALITY_REPORT_SQL = f"""
WITH {LOG_CTE},
c AS (
  SELECT
    (SELECT count(*) FROM order_lines) AS rows,
    (SELECT count(*) FROM order_lines) - count(*) AS redelivered,
    count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
    count(*) FILTER (WHERE order_date IS NULL) AS null_order_date,
    count(*) FILTER (WHERE contains(order_id, 'C')) AS refund_lines,
    count(*) FILTER (WHERE (contains(order_id, 'C') AND quantity > 0)
                        OR (NOT contains(order_id, 'C') AND quantity < 0)) AS sign_mismatch,
    count(*) FILTER (WHERE product_id = 'POST') AS postage_lines,
    count(*) FILTER (WHERE product_id IN ('TEST', 'TEST001', 'TEST002', 'PADS', 'ADJUST', 'ADJUST2', 'SP1002')) AS special_lines,
    count(*) FILTER (WHERE price = 0) AS zero_price,
    count(*) FILTER (WHERE price < 0) AS negative_price,
    count(*) FILTER (WHERE total <> quantity * price) AS total_mismatch
  FROM log
)
SELECT "check", CAST(line_count AS BIGINT) AS line_count FROM c
UNPIVOT (line_count FOR "check" IN (rows, redelivered, null_customer, null_order_date, refund_lines,
  sign_mismatch, postage_lines, special_lines, zero_price, negative_price, total_mismatch))
"""


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines reaching the log late, per order month."""
    log = read_log(spark, data_dir, ["order_date", "loaded_at"], where=F.col("order_date").isNotNull())
    return quality.late_line_report(log)


LATE_LINE_REPORT_SQL = f"""
WITH {LOG_CTE},
d AS (SELECT order_date, date_diff('microsecond', order_date, loaded_at) AS us FROM log WHERE order_date IS NOT NULL)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS period,
       count(*) AS n_lines,
       count(*) FILTER (WHERE us > 86400000000) AS late_1d,
       count(*) FILTER (WHERE us > 30 * 86400000000) AS late_30d,
       CAST(floor(max(us) / 86400000000) AS BIGINT) AS max_delay_days
FROM d GROUP BY 1
"""

# ---------------------------------------------------------------- cleaning


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero special-code amounts and drop price outliers; writes the cleaned log and the dropped ids."""
    log = read_log(spark, data_dir)
    # Zeroing leaves prices alone, so one fenced log (fences computed and the
    # log de-duplicated once, materialised) feeds both outputs.
    zeroed = filters.zero_special_products(log)
    priced = storage.checkpointed(cleaning.with_price_fence(zeroed))
    cleaned = cleaning.lines_within_fence(priced, log.columns)
    rejected = cleaning.lines_over_fence(priced).select("line_id")
    out = job_output(spark, data_dir, "clean_order_lines")
    version = storage.run_version()
    storage.write_new(rejected, f"{out}/rejected/v={version}")
    return storage.write_new(cleaned, f"{out}/cleaned/v={version}")


_FENCE_CTE = """
fence AS (
  SELECT customer_id,
         CAST(quantile_cont(CAST(price AS DOUBLE), 0.1) AS DOUBLE) AS p10,
         CAST(quantile_cont(CAST(price AS DOUBLE), 0.9) AS DOUBLE) AS p90,
         greatest(CAST(quantile_cont(CAST(price AS DOUBLE), 0.9) AS DOUBLE)
                  + 1.5 * (CAST(quantile_cont(CAST(price AS DOUBLE), 0.9) AS DOUBLE)
                           - CAST(quantile_cont(CAST(price AS DOUBLE), 0.1) AS DOUBLE)), 300.0) AS fence
  FROM log WHERE customer_id IS NOT NULL GROUP BY customer_id
)"""

CLEAN_ORDER_LINES_SQL = f"""
WITH {LOG_CTE}, {_FENCE_CTE}
SELECT l.line_id, l.order_id, l.product_id, l.description, l.quantity, l.order_date, l.price, l.customer_id,
       l.country,
       CASE WHEN l.product_id IN ('TEST', 'TEST001', 'TEST002', 'PADS', 'ADJUST', 'ADJUST2', 'SP1002')
            THEN CAST(0 AS DECIMAL(18,2)) ELSE l.total END AS total,
       l.loaded_at
FROM log l LEFT JOIN fence f USING (customer_id)
WHERE l.customer_id IS NULL OR CAST(l.price AS DOUBLE) <= f.fence
"""


def reject_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines priced strictly above their customer's outlier fence."""
    log = read_log(spark, data_dir, ["customer_id", "price"])
    return cleaning.reject_price_outliers(log)


REJECT_PRICE_OUTLIERS_SQL = f"""
WITH {LOG_CTE}, {_FENCE_CTE}
SELECT l.line_id, l.customer_id, l.price, f.fence
FROM log l JOIN fence f USING (customer_id)
WHERE CAST(l.price AS DOUBLE) > f.fence
"""


def zero_special_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line, with total 0.00 on the special stock codes of the product rules."""
    return filters.zero_special_products_by_join(read_log(spark, data_dir), read_product_rules(spark, data_dir))


ZERO_SPECIAL_PRODUCTS_SQL = f"""
WITH {LOG_CTE}
SELECT line_id, order_id, product_id, description, quantity, order_date, price, customer_id, country,
       CASE WHEN product_id IN (SELECT product_id FROM product_rules WHERE rule = 'zero_total')
            THEN CAST(0 AS DECIMAL(18,2)) ELSE total END AS total,
       loaded_at
FROM log
"""

# ---------------------------------------------------------------- filters


def history_before_month(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Log lines strictly before the start of the month."""
    return read_log(spark, data_dir, where=before_month(F.col("order_date"), month))


HISTORY_BEFORE_MONTH_SQL = f"WITH {LOG_CTE} SELECT * FROM log WHERE order_date < TIMESTAMP '2011-12-01 00:00:00'"


def month_slice(spark: SparkSession, data_dir: str, first: str = "2011-01", last: str = "2011-03") -> DataFrame:
    """Log lines of an inclusive range of months."""
    log = read_log(spark, data_dir)
    return filters.month_slice(log, first, last)


MONTH_SLICE_SQL = f"""WITH {LOG_CTE} SELECT * FROM log
WHERE order_date >= TIMESTAMP '2011-01-01 00:00:00' AND order_date < TIMESTAMP '2011-04-01 00:00:00'"""


def positive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positive-only variant of the log."""
    return filters.positive_only(read_log(spark, data_dir))


POSITIVE_LINES_SQL = f"WITH {LOG_CTE} SELECT * FROM log WHERE total > 0"


def postage_lines(spark: SparkSession, data_dir: str, product: str = "POST") -> DataFrame:
    """Positive lines of the postage marker product."""
    log = read_log(spark, data_dir, ["customer_id", "order_date", "total", "product_id"])
    return filters.marker_lines(log, product)


POSTAGE_LINES_SQL = f"""WITH {LOG_CTE}
SELECT line_id, customer_id, order_date, total FROM log WHERE product_id = 'POST' AND total > 0"""

# ---------------------------------------------------------------- per-line columns


def line_time_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.line_time_fields(read_log(spark, data_dir, ["order_date", "total"]))


LINE_TIME_FIELDS_SQL = f"""WITH {LOG_CTE}
SELECT line_id, CAST(month(order_date) AS INTEGER) AS month, strftime(order_date, '%Y-%m') AS year_month,
       date_diff('second', TIMESTAMP '1970-01-01 00:00:00', order_date) AS order_ts,
       CASE WHEN total > 0 THEN date_diff('second', TIMESTAMP '1970-01-01 00:00:00', order_date) ELSE 0 END
         AS order_ts_plus
FROM log WHERE order_date IS NOT NULL"""


def refund_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.refund_fields(read_log(spark, data_dir, ["order_id", "total", "quantity"]))


REFUND_FIELDS_SQL = f"""WITH {LOG_CTE}
SELECT line_id, contains(order_id, 'C') AS is_refund,
       CAST(CASE WHEN contains(order_id, 'C') THEN -total ELSE 0 END AS DECIMAL(18,2)) AS refund_total,
       CAST(CASE WHEN contains(order_id, 'C') THEN -quantity ELSE 0 END AS BIGINT) AS refund_quantity
FROM log"""

_SCAN_COLS = ["customer_id", "product_id", "order_id", "order_date", "total", "quantity", "price"]


def _stored_log(spark: SparkSession, data_dir: str, columns: list[str] | None = _SCAN_COLS) -> DataFrame:
    """The log without copies, written once for the passes of an ordered scan."""
    return storage.checkpointed(read_log(spark, data_dir, columns))


def running_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.running_by(_stored_log(spark, data_dir), "customer_id")


def running_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.running_by(_stored_log(spark, data_dir), "product_id")


def running_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.running_by(_stored_log(spark, data_dir), "order_id")


def _running_sql(key: str, suffix: str, where: str) -> str:
    w = f"(PARTITION BY {key} ORDER BY order_date, line_id ROWS UNBOUNDED PRECEDING)"
    return f"""WITH {LOG_CTE}
SELECT line_id, {key},
       CAST(sum(total) OVER {w} AS DECIMAL(28,2)) AS cumsum_total_by_{suffix},
       CAST(sum(quantity) OVER {w} AS BIGINT) AS cumsum_quantity_by_{suffix},
       CAST(sum(price) OVER {w} AS DECIMAL(28,2)) AS cumsum_price_by_{suffix}
FROM log WHERE {where}"""


RUNNING_BY_CUSTOMER_SQL = _running_sql("customer_id", "cust_id", "customer_id IS NOT NULL AND order_date IS NOT NULL")
RUNNING_BY_PRODUCT_SQL = _running_sql("product_id", "prod_id", "order_date IS NOT NULL")
RUNNING_BY_ORDER_SQL = _running_sql("order_id", "order_id", "order_date IS NOT NULL")


def line_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.line_deltas(_stored_log(spark, data_dir))


_CUST_W = "(PARTITION BY customer_id ORDER BY order_date, line_id)"
_CUST_RUN = "(PARTITION BY customer_id ORDER BY order_date, line_id ROWS UNBOUNDED PRECEDING)"
_EPOCH = "date_diff('second', TIMESTAMP '1970-01-01 00:00:00', order_date)"

LINE_DELTAS_SQL = f"""WITH {LOG_CTE}
SELECT line_id, customer_id,
       {_EPOCH} - lag({_EPOCH}) OVER {_CUST_W} AS order_ts_diff,
       quantity - lag(quantity) OVER {_CUST_W} AS quantity_diff,
       CAST(price - lag(price) OVER {_CUST_W} AS DECIMAL(19,2)) AS price_diff,
       CAST(total - lag(total) OVER {_CUST_W} AS DECIMAL(19,2)) AS total_diff
FROM log WHERE customer_id IS NOT NULL AND order_date IS NOT NULL"""


def running_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.running_refunds(_stored_log(spark, data_dir))


_REFUND_TOTAL = "CASE WHEN contains(order_id, 'C') THEN -total ELSE 0 END"
_REFUND_QTY = "CASE WHEN contains(order_id, 'C') THEN -quantity ELSE 0 END"

RUNNING_REFUNDS_SQL = f"""WITH {LOG_CTE}
SELECT line_id, customer_id,
       CAST(sum({_REFUND_TOTAL}) OVER {_CUST_RUN} AS DECIMAL(28,2)) AS refund_total_cumsum,
       CAST(sum({_REFUND_QTY}) OVER {_CUST_RUN} AS BIGINT) AS refund_quantity_cumsum
FROM log WHERE customer_id IS NOT NULL AND order_date IS NOT NULL"""


def running_refund_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.running_refund_ratio(_stored_log(spark, data_dir))


RUNNING_REFUND_RATIO_SQL = f"""WITH {LOG_CTE},
r AS (
  SELECT line_id, customer_id,
         sum({_REFUND_TOTAL}) OVER {_CUST_RUN} AS rt,
         sum(total) OVER {_CUST_RUN} AS t
  FROM log WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT line_id, customer_id, CAST(rt AS DOUBLE) / CAST(nullif(t, 0) AS DOUBLE) AS refund_ratio FROM r"""


def enriched_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole log with its 23 derived columns; those that follow a customer are null on guest lines."""
    return lines.enriched_log(_stored_log(spark, data_dir, columns=None))


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refund line of a customer with the purchase it takes back, to see how late refunds still arrive."""
    return lines.match_refunds(read_log(spark, data_dir, ["customer_id", "product_id", "order_id", "order_date", "total"]))


MATCH_REFUNDS_SQL = f"""WITH {LOG_CTE},
h AS (SELECT * FROM log WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
p AS (SELECT * FROM h WHERE NOT contains(order_id, 'C') AND total > 0)
SELECT r.line_id, r.customer_id, r.product_id, p.line_id AS purchase_line_id,
       date_diff('microsecond', p.order_date, r.order_date) // 86400000000 AS days
FROM h r LEFT JOIN p ON p.customer_id = r.customer_id AND p.product_id = r.product_id AND p.order_date <= r.order_date
WHERE contains(r.order_id, 'C')
QUALIFY row_number() OVER (PARTITION BY r.line_id ORDER BY p.order_date DESC NULLS LAST, p.line_id DESC) = 1"""
