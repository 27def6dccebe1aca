"""Results ignore input order and partitioning, and features at M never see lines from M on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spendcast.operators import lines, profiles
from spendcast.plans import features
from tests.helpers import GOLDEN, log_frame

# Extra made-up lines: several at one instant (ties broken by line_id) and a
# guest checkout without a customer.
EXTRA = [
    (30, "200", "A", 1, "2011-06-01 10:00:00", 2, 100, 200),
    (31, "200", "B", 1, "2011-06-01 10:00:00", 1, 50, 50),
    (29, "200", "POST", 1, "2011-06-01 10:00:00", 1, 20, 20),
    (32, "C201", "A", 1, "2011-06-01 10:00:00", -1, 100, -100),
    (33, "202", "A", None, "2011-06-02 10:00:00", 1, 100, 100),
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def log(spark):
    return log_frame(spark, GOLDEN + EXTRA)


def test_enriched_log_ignores_order_and_partitioning(log):
    shuffled = log.repartition(5).orderBy(F.rand(3))
    assert _rows(lines.enriched_log(log)) == _rows(lines.enriched_log(shuffled))
    assert _rows(profiles.wide_profile(lines.enriched_log(log))) == _rows(
        profiles.wide_profile(lines.enriched_log(shuffled))
    )


def test_ties_accumulate_by_line_id(log):
    running = {r.line_id: r.cumsum_total_by_order_id for r in lines.running_by(log, "order_id").collect()}
    assert [float(running[i]) for i in (29, 30, 31)] == [20.0, 220.0, 270.0]
    assert float(running[32]) == -100.0


def test_later_lines_do_not_change_features_at_the_month(spark, log):
    later = log_frame(spark, [
        (40, "300", "A", 1, "2011-12-01 00:00:00", 50, 100, 5000),
        (41, "C301", "B", 2, "2011-12-15 09:00:00", -3, 50, -150),
        (42, "302", "A", 6, "2011-12-20 09:00:00", 1, 100, 100),
    ])
    cols = list(features.BASIC_FEATURES)
    before = features.basic_snapshot(log, "2011-12").select("customer_id", *cols)
    after = features.basic_snapshot(log.unionByName(later), "2011-12").select("customer_id", *cols)
    assert _rows(before) == _rows(after)
