"""Aggregates from a caller's list, and refunds matched to purchases, on a small log made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from spendcast.jobs import customers
from spendcast.operators import lines, profiles
from tests.helpers import GOLDEN, log_frame


@pytest.fixture(scope="module")
def history(spark):
    return lines.with_refund_fields(log_frame(spark, GOLDEN))


def test_statistics_of_one_customer(history):
    pairs = [("total", "sum"), ("product_id", "mode"), ("quantity", "mode"), ("total", "last"), ("is_refund", "sum"), ("order_id", "nunique")]
    row = profiles.custom_profile(history, pairs).where("customer_id = 2").first()
    # quantities 5, -1, 2, 1, 3, 4 are all as frequent, so the smallest wins
    assert tuple(row) == (2, Decimal("1070.00"), "A", -1, Decimal("400.00"), 1, 5)


def test_only_nulls(history):
    pairs = [("country", stat) for stat in ("count", "nunique", "mode", "first", "max")]
    rows = profiles.custom_profile(history, pairs).collect()
    assert len(rows) == 5
    assert {tuple(r)[1:] for r in rows} == {(0, 0, None, None, None)}


@pytest.mark.parametrize("pair", [("colour", "mean"), ("total", "median"), ("country", "mean")])
def test_impossible_pairs_are_named(history, pair):
    with pytest.raises(ValueError, match="colour|median|country"):
        profiles.custom_profile(history, [("total", "sum"), pair])


def test_columns_of_the_enriched_log(spark, odd_dir):
    pairs = [("cumsum_total_by_prod_id", "mean"), ("total_diff", "max")]
    both = customers.custom_profile(spark, odd_dir, aggregates=pairs)
    wide = customers.wide_profile(spark, odd_dir)
    expected = {r["customer_id"]: r["cumsum_total_by_prod_id_mean"] for r in wide.collect()}
    assert {r["customer_id"]: r["cumsum_total_by_prod_id_mean"] for r in both.collect()} == pytest.approx(expected)


def test_refunds_take_the_latest_purchase(spark):
    log = log_frame(spark, [
        (1, "100", "A", 1, "2011-01-01 10:00:00", 1, 5, 5),
        (9, "101", "A", 1, "2011-01-03 10:00:00", 1, 5, 5),
        (8, "101", "A", 1, "2011-01-03 10:00:00", 1, 5, 5),
        (2, "C102", "A", 1, "2011-01-03 10:00:00", -1, 5, -5),
        (3, "C103", "A", 1, "2011-01-03 09:59:59", -1, 5, -5),
        (4, "C104", "A", 1, "2011-02-03 09:00:00", -1, 5, -5),
        (5, "C105", "a", 1, "2011-02-03 09:00:00", -1, 5, -5),
        (6, "C106", "A", None, "2011-02-03 09:00:00", -1, 5, -5),
        (7, "107", "A", 1, "2011-02-01 09:00:00", 1, 0, 0),
    ])
    got = {r["line_id"]: (r["purchase_line_id"], r["days"]) for r in lines.match_refunds(log).collect()}
    assert got == {2: (9, 0), 3: (1, 1), 4: (9, 30), 5: (None, None)}
