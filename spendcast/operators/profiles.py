"""Per-customer aggregates over a history of lines.

Every aggregate here is algebraic or has a partial form, so Spark combines
rows map-side before the shuffle by customer: a customer holding a third of
all lines costs one partial buffer per task, not one task for all its lines.
Distinct counts are computed as their own two-step aggregation instead of
mixing `count(DISTINCT)` into a wide aggregate, which would make Spark
replicate every row once per distinct column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.operators.moments import group_statistics
from spendcast.operators.prefix import ordered_scan

from spendcast.functions.columns import (
    epoch_seconds,
    is_refund,
    line_order_key,
    month_bucket,
    purchase_epoch,
    sample_skew,
    year_month_text,
)

PROFILE_COLUMNS = ("quantity", "price", "total")
PROFILE_STATS = ("mean", "max", "min", "sum", "count", "std", "skew")


def statistic(stat: str, x: Column) -> Column:
    """One named statistic of a numeric column as an aggregate expression."""
    if stat == "mean":
        return F.avg(x)
    if stat == "max":
        return F.max(x)
    if stat == "min":
        return F.min(x)
    if stat == "sum":
        # A sum over no values is 0, matching a count of 0.
        return F.coalesce(F.sum(x), F.lit(0.0))
    if stat == "count":
        return F.count(x)
    if stat == "std":
        return F.stddev_samp(x)
    if stat == "skew":
        return sample_skew(x)
    raise ValueError(f"unknown statistic {stat}")


def with_customer(history: DataFrame) -> DataFrame:
    return history.where(F.col("customer_id").isNotNull())


def customer_profile(history: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Mean, max, min, sum, count, sample std and adjusted skew per customer, as doubles."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        for stat in PROFILE_STATS:
            aggs.append(statistic(stat, x).alias(f"{c}_{stat}"))
    return with_customer(history).groupBy("customer_id").agg(*aggs)


def total_skew(history: DataFrame) -> DataFrame:
    x = F.col("total").cast("double")
    return with_customer(history).groupBy("customer_id").agg(F.count(x).alias("n"), sample_skew(x).alias("total_skew"))


def distinct_count(history: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Exact distinct values of a column per customer, as a two-step aggregation."""
    return (
        with_customer(history)
        .select("customer_id", column)
        .where(F.col(column).isNotNull())
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias(name or f"{column}_nunique"))
    )


def distinct_counts(history: DataFrame) -> DataFrame:
    customers = with_customer(history).select("customer_id").distinct()
    orders = distinct_count(history, "order_id")
    products = distinct_count(history, "product_id")
    return (
        customers.join(orders, "customer_id", "left")
        .join(products, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("order_id_nunique", F.lit(0)).alias("order_id_nunique"),
            F.coalesce("product_id_nunique", F.lit(0)).alias("product_id_nunique"),
        )
    )


def modal_month(history: DataFrame) -> DataFrame:
    """Most frequent month of year and year-month among each customer's lines.

    Ties go to the smallest value.  The choice is a `min_by` over one BIGINT
    key, -count * 10^6 + YYYYMM (or + month), which orders by count
    descending, then value, and keeps the aggregate on the hash path.
    """
    dated = with_customer(history).where(F.col("order_date").isNotNull())
    by_ym = dated.groupBy(
        "customer_id",
        year_month_text(F.col("order_date")).alias("year_month"),
        (F.year("order_date") * 100 + F.month("order_date")).cast("bigint").alias("yyyymm"),
    ).agg(F.count(F.lit(1)).alias("n"))
    by_month = by_ym.groupBy("customer_id", (F.col("yyyymm") % 100).cast("int").alias("month")).agg(
        F.sum("n").alias("n")
    )
    scale = F.lit(1_000_000).cast("bigint")
    ym_mode = by_ym.groupBy("customer_id").agg(
        F.min_by("year_month", -F.col("n") * scale + F.col("yyyymm")).alias("year_month_mode")
    )
    m_mode = by_month.groupBy("customer_id").agg(
        F.min_by("month", -F.col("n") * scale + F.col("month")).alias("month_mode")
    )
    return m_mode.join(ym_mode, "customer_id").select("customer_id", "month_mode", "year_month_mode")


def refund_profile(history: DataFrame) -> DataFrame:
    """Refund line count, refunded amount and refunded units per customer."""
    flag = is_refund(F.col("order_id"))
    return with_customer(history).groupBy("customer_id").agg(
        F.count(F.when(flag, F.lit(1))).alias("is_refund_sum"),
        F.coalesce(F.sum(F.when(flag, -F.col("total"))), F.lit(0)).cast("decimal(28,2)").alias("refund_total_sum"),
        F.coalesce(F.sum(F.when(flag, -F.col("quantity"))), F.lit(0)).cast("bigint").alias("refund_quantity_sum"),
    )


def date_extent(log: DataFrame) -> DataFrame:
    """Earliest and latest order time and their months; one row."""
    out = log.agg(F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
    return out.select(
        "first_order",
        "last_order",
        month_bucket(F.col("first_order")).alias("first_month"),
        month_bucket(F.col("last_order")).alias("last_month"),
    )


def first_last_purchase(history: DataFrame) -> DataFrame:
    """Epoch seconds and purchase epoch on each customer's first and last line."""
    dated = with_customer(history).where(F.col("order_date").isNotNull())
    key = line_order_key(F.col("order_date"), F.col("line_id"))
    ts = epoch_seconds(F.col("order_date"))
    plus = purchase_epoch(F.col("order_date"), F.col("total"))
    return dated.groupBy("customer_id").agg(
        F.min_by(ts, key).alias("order_ts_first"),
        F.max_by(ts, key).alias("order_ts_last"),
        F.min_by(plus, key).alias("order_ts_plus_first"),
        F.max_by(plus, key).alias("order_ts_plus_last"),
    )


def grouped_percentiles(df: DataFrame, group: str, value: str, probs: Sequence[float], bucket_width: float = 1.0) -> DataFrame:
    """Exact percentiles of `value` per group, by linear interpolation at position q * (n - 1).

    Equal values collapse to one counted row first (map-side), then a
    bucketed running count per group (`prefix.ordered_scan`, buckets of
    `bucket_width` in value) gives every distinct value its rank range, and
    the two order statistics around each position are picked with hash
    aggregates.  No task ever holds a whole group; for money with two decimals
    and a width of 1, a window holds at most 100 distinct values.
    Returns the group column and p0, p1, ... in the order of `probs`.
    """
    x = F.col(value).cast("double")
    counted = df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).groupBy(group, x.alias("_v")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    scanned = ordered_scan(counted, [group], ["_v"], F.floor(F.col("_v") / F.lit(bucket_width)), sums={"_upto": F.col("_n")})
    sizes = counted.groupBy(group).agg(F.sum("_n").alias("_size"))
    ranked = scanned.join(sizes, group)
    first = F.col("_upto") - F.col("_n")
    aggs = []
    for i, q in enumerate(probs):
        pos = F.lit(float(q)) * (F.col("_size") - 1).cast("double")
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            covers = (rank >= first) & (rank < F.col("_upto"))
            aggs.append(F.max(F.when(covers, F.col("_v"))).alias(f"_{side}{i}"))
        aggs.append(F.first(pos - F.floor(pos)).alias(f"_frac{i}"))
    picked = ranked.groupBy(group).agg(*aggs)
    return picked.select(
        group,
        *[
            (F.col(f"_lo{i}") + F.col(f"_frac{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"p{i}")
            for i in range(len(probs))
        ],
    )


def price_fence(log: DataFrame, lo: float = 0.1, hi: float = 0.9, k: float = 1.5, floor: float = 300.0,
                relative_error: float | None = None) -> DataFrame:
    """Per customer p10, p90 and the upper fence max(p90 + k(p90 - p10), floor).

    Exact by default, through `grouped_percentiles`, which never gathers a
    customer's prices in one task; `relative_error` switches to Spark's
    approximate percentile with that rank error.
    """
    if relative_error is None:
        pct = grouped_percentiles(with_customer(log), "customer_id", "price", [lo, hi])
        p10, p90 = F.col("p0"), F.col("p1")
    else:
        price = F.col("price").cast("double")
        approx = F.percentile_approx(price, F.array(F.lit(lo), F.lit(hi)), int(round(1.0 / relative_error)))
        pct = with_customer(log).groupBy("customer_id").agg(approx.alias("_p"))
        p10, p90 = F.col("_p")[0].cast("double"), F.col("_p")[1].cast("double")
    return pct.select(
        "customer_id",
        p10.alias("p10"),
        p90.alias("p90"),
        F.greatest(p90 + F.lit(k) * (p90 - p10), F.lit(float(floor))).alias("fence"),
    )


# The wide profile: for each enriched column, the statistics aggregated per
# customer.  `first` and `last` follow line order.
WIDE_SPEC: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("order_ts", ("first", "last")),
    ("order_ts_plus", ("first", "last")),
    ("order_ts_diff", ("max", "mean", "sum", "std", "skew")),
    ("quantity_diff", ("max", "mean", "sum", "std", "skew")),
    ("price_diff", ("mean", "sum", "std", "skew")),
    ("total_diff", ("max", "mean", "sum", "std", "skew")),
    ("quantity", ("mean", "sum", "std", "skew")),
    ("price", ("mean", "sum", "std", "skew")),
    ("total", ("mean", "sum", "std", "skew")),
    ("cumsum_total_by_cust_id", ("mean", "sum", "std", "skew")),
    ("cumsum_quantity_by_cust_id", ("mean", "sum", "std", "skew")),
    ("cumsum_price_by_cust_id", ("mean", "sum", "std", "skew")),
    ("cumsum_total_by_prod_id", ("mean", "sum", "std", "skew")),
    ("cumsum_quantity_by_prod_id", ("mean", "sum", "std", "skew")),
    ("cumsum_price_by_prod_id", ("mean", "sum", "std", "skew")),
    ("cumsum_total_by_order_id", ("mean", "sum", "std", "skew")),
    ("cumsum_quantity_by_order_id", ("mean", "sum", "std", "skew")),
    ("cumsum_price_by_order_id", ("mean", "sum", "std", "skew")),
    ("is_refund", ("sum", "skew")),
    ("refund_total", ("sum", "skew")),
    ("refund_quantity", ("sum", "skew")),
    ("refund_total_cumsum", ("mean", "sum", "std", "skew")),
    ("refund_quantity_cumsum", ("mean", "sum", "std", "skew")),
    ("order_id", ("nunique",)),
    ("product_id", ("nunique",)),
)

WIDE_FEATURES = tuple(f"{col}_{stat}" for col, stats in WIDE_SPEC for stat in stats)


def wide_columns() -> list[Column]:
    """What `wide_profile` reads of the enriched log, numbers as the doubles it computes with.

    Running sums of money take up three times as much room as decimals.
    """
    numbers = [F.col(col).cast("double").alias(col) for col, stats in WIDE_SPEC if "nunique" not in stats]
    return [F.col(c) for c in ("customer_id", "line_id", "order_date", "order_id", "product_id")] + numbers


def wide_profile(enriched: DataFrame, keys: Sequence[str] = ("customer_id",)) -> DataFrame:
    """The 87 aggregates of the enriched log per customer, or per other `keys`, named {column}_{stat}."""
    known, keys = with_customer(enriched), list(keys)
    out = group_statistics(known, keys, [(col, stats) for col, stats in WIDE_SPEC if "nunique" not in stats], "order_date", "line_id")
    for col in [col for col, stats in WIDE_SPEC if "nunique" in stats]:
        values = known.where(F.col(col).isNotNull()).select(*keys, col).distinct()
        out = out.join(values.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias(f"{col}_nunique")), keys, "left")
    return out.select(*keys, *WIDE_FEATURES)


NUMERIC_STATS = ("mean", "sum", "std", "skew")
CUSTOM_STATS = ("mean", "max", "min", "sum", "count", "std", "skew", "first", "last", "nunique", "mode")


def custom_profile(lines: DataFrame, aggregates: Sequence[tuple[str, str]]) -> DataFrame:
    """One column {column}_{statistic} per customer for each listed pair, over dated lines.

    Nulls are skipped: a count, sum or number of distinct values of nothing is
    0, every other statistic null.  `first` and `last` follow line order;
    `mode` is the most frequent value, the smallest of several.  Columns keep
    their type except under mean, std and skew, which give doubles.  A column
    or statistic that does not exist, or a sum or mean of text, raises a
    ValueError that names it.
    """
    pairs = list(dict.fromkeys((column, stat) for column, stat in aggregates))
    types = dict(lines.dtypes)
    for column, stat in pairs:
        if column not in types:
            raise ValueError(f"unknown column {column}")
        if stat not in CUSTOM_STATS:
            raise ValueError(f"unknown statistic {stat}")
        if stat in NUMERIC_STATS and not types[column].startswith(("bigint", "int", "decimal", "double", "boolean")):
            raise ValueError(f"no {stat} of column {column}, which holds {types[column]}")

    order_key = line_order_key(F.col("order_date"), F.col("line_id"))
    aggs = [F.count("*").alias("_lines")]
    for column, stat in pairs:
        x = F.col(column)
        number = x.cast("int") if types[column] == "boolean" else x
        if stat in ("first", "last"):
            pick = F.min_by if stat == "first" else F.max_by
            aggs.append(pick(x, F.when(x.isNotNull(), order_key)).alias(f"{column}_{stat}"))
        elif stat == "sum":
            aggs.append(F.coalesce(F.sum(number), F.lit(0)).alias(f"{column}_sum"))
        elif stat in NUMERIC_STATS:
            aggs.append(statistic(stat, number.cast("double")).alias(f"{column}_{stat}"))
        elif stat not in ("nunique", "mode"):
            aggs.append(statistic(stat, x).alias(f"{column}_{stat}"))
    out = with_customer(lines).groupBy("customer_id").agg(*aggs)

    # Values are counted per customer first, so that a frequent one reaches the second step as one row.
    for column in dict.fromkeys(column for column, stat in pairs if stat in ("nunique", "mode")):
        values = with_customer(lines).select("customer_id", F.col(column).alias("_value")).where(F.col("_value").isNotNull())
        counted = values.groupBy("customer_id", "_value").agg((-F.count("*")).alias("_rank"))
        out = out.join(
            counted.groupBy("customer_id").agg(
                F.count("*").alias(f"_distinct_{column}"), F.min(F.struct("_rank", "_value"))["_value"].alias(f"{column}_mode")
            ),
            "customer_id",
            "left",
        ).withColumn(f"{column}_nunique", F.coalesce(f"_distinct_{column}", F.lit(0)))
    return out.select("customer_id", *[f"{column}_{stat}" for column, stat in pairs])
