"""Validation reports over the delivered log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.columns import is_refund, micros_between, month_bucket
from spendcast.sources.tables import POSTAGE_CODE, SPECIAL_CODES

QUALITY_CHECKS = (
    "rows", "redelivered", "null_customer", "null_order_date", "refund_lines", "sign_mismatch",
    "postage_lines", "special_lines", "zero_price", "negative_price", "total_mismatch",
)


def data_quality_report(raw: DataFrame, codes: Sequence[str] = SPECIAL_CODES, marker: str = POSTAGE_CODE) -> DataFrame:
    """One row per check with the number of rows it counts.

    `rows` counts delivered rows; `redelivered` is rows minus distinct
    line_id; every other check counts distinct lines.  One grouping collapses
    copies (map-side first) and one global aggregate counts every check.
    """
    cols = ["line_id", "order_id", "product_id", "quantity", "order_date", "price", "customer_id", "total"]
    # Copies repeat every column, so grouping on all of them gives one row per
    # line_id together with its number of delivered copies.
    lines = raw.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    refund = is_refund(F.col("order_id"))

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    counts = lines.agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("_lines"),
        n(F.col("customer_id").isNull()).alias("null_customer"),
        n(F.col("order_date").isNull()).alias("null_order_date"),
        n(refund).alias("refund_lines"),
        n((refund & (F.col("quantity") > 0)) | (~refund & (F.col("quantity") < 0))).alias("sign_mismatch"),
        n(F.col("product_id") == marker).alias("postage_lines"),
        n(F.col("product_id").isin(list(codes))).alias("special_lines"),
        n(F.col("price") == 0).alias("zero_price"),
        n(F.col("price") < 0).alias("negative_price"),
        n(F.col("total") != F.col("quantity") * F.col("price")).alias("total_mismatch"),
    )
    both = counts.withColumn("redelivered", F.col("rows") - F.col("_lines"))
    stacked = F.stack(F.lit(len(QUALITY_CHECKS)), *[x for c in QUALITY_CHECKS for x in (F.lit(c), F.coalesce(F.col(c), F.lit(0)).cast("bigint"))])
    return both.select(stacked.alias("check", "line_count"))


def late_line_report(log: DataFrame) -> DataFrame:
    """Per order month: lines, lines over 1 and 30 days late, and the largest delay in whole days."""
    day_us = 86_400 * 1_000_000
    delay = micros_between(F.col("order_date"), F.col("loaded_at")).cast("bigint")
    dated = log.where(F.col("order_date").isNotNull())
    return dated.groupBy(month_bucket(F.col("order_date")).alias("period")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(delay > day_us, 1)).alias("late_1d"),
        F.count(F.when(delay > 30 * day_us, 1)).alias("late_30d"),
        F.floor(F.max(delay) / F.lit(day_us)).cast("bigint").alias("max_delay_days"),
    )
