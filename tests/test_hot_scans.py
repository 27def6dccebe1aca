"""Running scans cut hot customers, products and orders into ranges and still give exact results."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendcast.operators import lines
from spendcast.sources.tables import read_log
from tests.helpers import GOLDEN, log_frame

# Made-up lines: one order of many lines at a single instant (line ids far
# apart and close together), more lines of the same customer earlier and later
# that day, and a guest checkout at the same instant.
HOT_ORDER = [
    (1000 + i, "300", "A" if i % 3 else "B", 7, "2011-07-04 12:00:00", i + 1, 10 + i, (i + 1) * (10 + i))
    for i in range(9)
] + [
    (10**15, "300", "A", 7, "2011-07-04 12:00:00", 2, 5, 10),
    (-(10**15), "300", "POST", 7, "2011-07-04 12:00:00", 1, 20, 20),
    (999, "300", "B", 7, "2011-07-04 12:00:00", 3, 7, 21),
]
SAME_DAY = [
    (40, "301", "A", 7, "2011-07-04 08:00:00", 1, 100, 100),
    (41, "301", "B", 7, "2011-07-04 08:00:00", 1, 50, 50),
    (42, "C302", "A", 7, "2011-07-04 18:30:00", -1, 100, -100),
    (43, "303", "A", None, "2011-07-04 12:00:00", 1, 100, 100),
    (44, "304", "A", 7, "2011-07-04 12:00:01", 2, 100, 200),
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _texts(df):
    return sorted(str(tuple(r)) for r in df.collect())


@pytest.fixture(scope="module")
def dated(spark):
    log = log_frame(spark, GOLDEN + HOT_ORDER + SAME_DAY)
    cols = ["line_id", "customer_id", "order_id", "product_id", "order_date", *lines.VALUE_COLUMNS]
    return log.where(F.col("order_date").isNotNull()).select(*cols)


def _plain_running(df, key):
    w = Window.partitionBy(key).orderBy("order_date", "line_id").rowsBetween(Window.unboundedPreceding, 0)
    suffix = {"customer_id": "cust_id", "product_id": "prod_id", "order_id": "order_id"}[key]
    return df.select("line_id", *[F.sum(c).over(w).alias(f"cumsum_{c}_by_{suffix}") for c in lines.VALUE_COLUMNS])


@pytest.mark.parametrize("ranges", [2, 16, lines.TIME_RANGES])
@pytest.mark.parametrize("key", ["order_id", "product_id", "customer_id"])
def test_scan_matches_plain_window(dated, key, ranges):
    keyed = dated.where(F.col(key).isNotNull())
    scanned = lines.with_running_sums(lines.with_time_ranges(keyed, ranges), key)
    suffix = {"customer_id": "cust_id", "product_id": "prod_id", "order_id": "order_id"}[key]
    got = scanned.select("line_id", *[f"cumsum_{c}_by_{suffix}" for c in lines.VALUE_COLUMNS])
    assert _rows(got) == _rows(_plain_running(keyed, key))


@pytest.mark.parametrize("ranges", [2, 16])
def test_previous_values_cross_ranges(dated, ranges):
    customers = lines.with_refund_fields(dated.where(F.col("customer_id").isNotNull()))
    scanned = lines.with_customer_scan(lines.with_time_ranges(customers, ranges))
    w = Window.partitionBy("customer_id").orderBy("order_date", "line_id")
    expected = customers.select("line_id", (F.col("total") - F.lag("total").over(w)).alias("total_diff"))
    assert _rows(scanned.select("line_id", "total_diff")) == _rows(expected)


def test_ranges_follow_the_order_and_split_a_hot_instant(spark):
    # 4,000 lines, a third of them at one instant and with line ids in one dense cluster.
    hot = F.col("id") % 3 == 0
    made = spark.range(4000).select(
        F.when(hot, F.col("id")).otherwise(F.col("id") * 10**9).alias("line_id"),
        F.when(hot, F.lit(10**6)).otherwise(F.col("id") * 600).cast("timestamp").cast("timestamp_ntz").alias("order_date"),
    )
    ranged = lines.with_time_ranges(made, 20).orderBy("order_date", "line_id").collect()
    numbers = [r[lines.RANGE] for r in ranged]
    assert numbers == sorted(numbers)
    assert max(Counter(numbers).values()) <= 2 * len(ranged) / 20


def test_enriched_log_keeps_every_line_and_column(spark, odd_dir):
    log = read_log(spark, odd_dir)
    enriched = lines.enriched_log(log)
    assert enriched.columns == [*log.columns, *lines.ENRICHED_COLUMNS]
    assert _texts(enriched.select(*log.columns)) == _texts(log)
    assert _texts(lines.enriched_log(log, ranges=3)) == _texts(enriched)
    guests = enriched.where("customer_id IS NULL AND order_date IS NOT NULL")
    assert guests.count() > 0
    filled = guests.select(F.count("cumsum_total_by_cust_id"), F.count("total_diff"), F.count("cumsum_total_by_prod_id")).first()
    assert tuple(filled) == (0, 0, guests.count())
    undated = enriched.where("order_date IS NULL")
    assert undated.select(F.count("cumsum_total_by_order_id"), F.count("order_ts")).first() == (0, 0)
    assert undated.where("refund_total IS NULL").count() == 0


def test_empty_log(spark, dated):
    assert lines.enriched_log(dated.limit(0)).count() == 0
