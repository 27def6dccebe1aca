"""Per-line derived columns: calendar fields, refunds, running sums and deltas.

Lines are ordered by (order_date, line_id) inside every group, so lines that
share a timestamp still accumulate one at a time and results do not depend on
file order.  Running sums and previous values use `prefix.ordered_scan` over
time ranges of similar size, so that a hot customer, product or order is spread
over many tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.columns import epoch_micros, epoch_seconds, is_refund, line_order_key, micros_between, purchase_epoch, refunded, year_month_text
from spendcast.operators.prefix import Scan, ordered_scan, ordered_scans

LINE_ORDER = ("order_date", "line_id")
VALUE_COLUMNS = ("total", "quantity", "price")


def _line_key() -> F.Column:
    return line_order_key(F.col("order_date"), F.col("line_id"))


TIME_RANGES = 512
"""Ranges of similar size that the lines are cut into along their order."""

RANGE = "_time_range"


def with_time_ranges(lines: DataFrame, ranges: int = TIME_RANGES) -> DataFrame:
    """Adds the number of each dated line's range in (order_date, line_id) order.

    The cut points are approximate quantiles over all lines, so a range holds
    about one in `ranges` lines at most, and so does any customer's, product's
    or order's part of it, however the key's lines are spread over time.  An
    instant that holds more than a range's share turns up as a repeated cut
    point; its lines are cut further, by quantiles of line_id.
    """
    shares = [i / ranges for i in range(1, ranges)]
    placed = lines.withColumns({"_at": epoch_micros(F.col("order_date")).cast("double"), "_id": F.col("line_id").cast("double")})
    cuts = placed.agg(*[F.percentile_approx(c, shares, 10 * ranges).alias(c) for c in ("_at", "_id")]).first()
    repeated = [at for at, times in Counter(cuts["_at"] or []).items() if times > 1]
    splits = [[-math.inf, *sorted(set(cuts[c] or [0.0])), math.inf] for c in ("_at", "_id")]
    bucketizer = Bucketizer(inputCols=["_at", "_id"], outputCols=["_at_range", "_id_range"], splitsArray=splits)
    within = F.when(F.col("_at").isin(repeated), F.col("_id_range")).otherwise(F.lit(ranges))
    number = (F.col("_at_range") * (ranges + 1) + within).cast("bigint")
    return bucketizer.transform(placed).select(*lines.columns, number.alias(RANGE))


def line_time_fields(log: DataFrame) -> DataFrame:
    """month (1-12), year_month text, epoch seconds and purchase epoch per dated line."""
    return log.where(F.col("order_date").isNotNull()).select(
        "line_id",
        F.month("order_date").alias("month"),
        year_month_text(F.col("order_date")).alias("year_month"),
        epoch_seconds(F.col("order_date")).alias("order_ts"),
        purchase_epoch(F.col("order_date"), F.col("total")).alias("order_ts_plus"),
    )


def with_refund_fields(log: DataFrame) -> DataFrame:
    """Adds is_refund, refund_total and refund_quantity to every line."""
    flag = is_refund(F.col("order_id"))
    return log.withColumns(
        {
            "is_refund": flag,
            "refund_total": refunded(flag, F.col("total"), "decimal(18,2)"),
            "refund_quantity": refunded(flag, F.col("quantity"), "bigint"),
        }
    )


def refund_fields(log: DataFrame) -> DataFrame:
    return with_refund_fields(log).select("line_id", "is_refund", "refund_total", "refund_quantity")


_KEY_SUFFIX = {"customer_id": "cust_id", "product_id": "prod_id", "order_id": "order_id"}


def _running_sums(key: str) -> dict[str, F.Column]:
    return {f"cumsum_{c}_by_{_KEY_SUFFIX[key]}": F.col(c) for c in VALUE_COLUMNS}


def with_running_sums(ranged: DataFrame, key: str) -> DataFrame:
    """Adds cumsum_{total,quantity,price}_by_{key} in (order_date, line_id) order to lines with time ranges."""
    return ordered_scan(ranged, [key], LINE_ORDER, F.col(RANGE), sums=_running_sums(key), order_key=_line_key())


def running_by(log: DataFrame, key: str) -> DataFrame:
    """Running sums of total, quantity and price per key, one row per dated line."""
    lines = log.where(F.col("order_date").isNotNull() & F.col(key).isNotNull())
    scanned = with_running_sums(with_time_ranges(lines.select("line_id", key, "order_date", *VALUE_COLUMNS)), key)
    return scanned.select("line_id", key, *[f"cumsum_{c}_by_{_KEY_SUFFIX[key]}" for c in VALUE_COLUMNS])


def customer_lines(log: DataFrame) -> DataFrame:
    return log.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())


def _customer_scan() -> Scan:
    sums = {"refund_total_cumsum": F.col("refund_total"), "refund_quantity_cumsum": F.col("refund_quantity")}
    previous = {"_prev_ts": epoch_seconds(F.col("order_date")), **{f"_prev_{c}": F.col(c) for c in VALUE_COLUMNS}}
    return Scan("customer_id", _running_sums("customer_id") | sums, previous)


def with_customer_scan(ranged: DataFrame) -> DataFrame:
    """One ordered scan per customer adding running sums, refunds and deltas to lines with time ranges.

    Adds cumsum_*_by_cust_id, refund_total_cumsum, refund_quantity_cumsum,
    refund_ratio, order_ts, order_ts_plus and the four *_diff columns.
    Expects the refund fields to be present.  The ratio is null where the
    running total is exactly 0.
    """
    scan = _customer_scan()
    return _with_deltas(
        ordered_scan(ranged, [scan.key], LINE_ORDER, F.col(RANGE), sums=scan.sums, previous=scan.previous, order_key=_line_key())
    )


def _with_deltas(scanned: DataFrame) -> DataFrame:
    scanned = scanned.withColumns(
        {
            "order_ts": epoch_seconds(F.col("order_date")),
            "order_ts_plus": purchase_epoch(F.col("order_date"), F.col("total")),
        }
    )
    return scanned.withColumns(
        {
            "order_ts_diff": F.col("order_ts") - F.col("_prev_ts"),
            "quantity_diff": F.col("quantity") - F.col("_prev_quantity"),
            "price_diff": F.col("price") - F.col("_prev_price"),
            "total_diff": F.col("total") - F.col("_prev_total"),
            "refund_ratio": F.try_divide(
                F.col("refund_total_cumsum").cast("double"), F.col("cumsum_total_by_cust_id").cast("double")
            ),
        }
    ).drop("_prev_ts", "_prev_quantity", "_prev_price", "_prev_total")


def _customer_scan_of_log(log: DataFrame) -> DataFrame:
    cols = ["line_id", "customer_id", "order_id", "order_date", *VALUE_COLUMNS]
    return with_customer_scan(with_time_ranges(with_refund_fields(customer_lines(log).select(*cols))))


def line_deltas(log: DataFrame) -> DataFrame:
    """Change in epoch seconds, quantity, price and total since the customer's previous line."""
    return _customer_scan_of_log(log).select(
        "line_id", "customer_id", "order_ts_diff", "quantity_diff", "price_diff", "total_diff"
    )


def running_refunds(log: DataFrame) -> DataFrame:
    return _customer_scan_of_log(log).select("line_id", "customer_id", "refund_total_cumsum", "refund_quantity_cumsum")


def running_refund_ratio(log: DataFrame) -> DataFrame:
    """Running refunds over the running net total; null where that total is exactly 0."""
    return _customer_scan_of_log(log).select("line_id", "customer_id", "refund_ratio")


def match_refunds(log: DataFrame) -> DataFrame:
    """Each refund line of a customer with the latest purchase of the same product, and the days between.

    A purchase counts from its own time on; of several at one time, the one
    with the highest line_id is taken.  Lines of one customer, product and time
    are combined before the scan, which runs per day, so neither an account
    with most of the lines nor a bulk order ends up in one task.
    """
    keys = ["customer_id", "product_id", "order_date"]
    refund = is_refund(F.col("order_id"))
    bought = F.max(F.when(~refund & (F.col("total") > 0), F.col("line_id")))
    lines = customer_lines(log)
    times = lines.groupBy(*keys).agg(bought.alias("_bought"))
    purchase = F.when(F.col("_bought").isNotNull(), F.struct("order_date", "_bought"))
    latest = ordered_scan(times, keys[:2], ["order_date"], F.col("order_date").cast("date"), maxima={"_purchase": purchase})
    elapsed = micros_between(F.col("_purchase.order_date"), F.col("order_date"))
    return lines.where(refund).select("line_id", *keys).join(latest, keys).select(
        "line_id",
        "customer_id",
        "product_id",
        F.col("_purchase._bought").alias("purchase_line_id"),
        F.floor(elapsed / F.lit("86400000000").cast("decimal(11,0)")).cast("bigint").alias("days"),
    )


ENRICHED_COLUMNS = (
    "month", "year_month",
    "cumsum_total_by_cust_id", "cumsum_quantity_by_cust_id", "cumsum_price_by_cust_id",
    "cumsum_total_by_prod_id", "cumsum_quantity_by_prod_id", "cumsum_price_by_prod_id",
    "cumsum_total_by_order_id", "cumsum_quantity_by_order_id", "cumsum_price_by_order_id",
    "order_ts", "order_ts_plus", "order_ts_diff", "quantity_diff", "price_diff", "total_diff",
    "is_refund", "refund_total", "refund_quantity",
    "refund_total_cumsum", "refund_quantity_cumsum", "refund_ratio",
)


def enriched_log(log: DataFrame, ranges: int = TIME_RANGES) -> DataFrame:
    """The log, every line and column of it, plus its 23 derived columns.

    Product and order running sums count guest checkouts; the columns that
    follow a customer's lines are null there.  Lines without a date have no
    place in the order, so they take part in no running sum and only their
    refund fields are filled.  `log` is read several times: store it first
    where it is costly to produce.
    """
    lines = with_refund_fields(log)
    ranged = with_time_ranges(lines.where(F.col("order_date").isNotNull()), ranges)
    scans = [*[Scan(key, _running_sums(key)) for key in ("product_id", "order_id")], _customer_scan()]
    scanned = _with_deltas(ordered_scans(ranged, LINE_ORDER, RANGE, scans, _line_key()))
    scanned = scanned.withColumns({"month": F.month("order_date"), "year_month": year_month_text(F.col("order_date"))})
    undated = lines.where(F.col("order_date").isNull())
    return scanned.unionByName(undated, allowMissingColumns=True).select(*log.columns, *ENRICHED_COLUMNS)


CUSTOMER_SHARE = 64
"""A customer with more than one in so many lines is spread over as many tasks."""


def enriched_history(log: DataFrame, columns: Sequence[Column] = ()) -> DataFrame:
    """The enriched lines of customers, those of one customer together, with all columns or only `columns`.

    Aggregates per customer then combine nearly all lines before they are
    shuffled.  Only the few customers with a large share of all lines are in
    several tasks.  They are in line order, so sums of fractions come out the same
    however the log is stored.
    """
    known = customer_lines(log)
    sizes = known.groupBy("customer_id").count()
    large = [row.customer_id for row in sizes.where(F.col("count") > known.count() // CUSTOMER_SHARE + 1).collect()]
    part = F.when(F.col("customer_id").isin(large), F.pmod(F.xxhash64("line_id"), F.lit(CUSTOMER_SHARE)))
    enriched = customer_lines(enriched_log(log)).select(*columns or "*")
    return enriched.repartition("customer_id", part).sortWithinPartitions("customer_id", *LINE_ORDER)
