"""Feature snapshots of several months, and the distance between their distributions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcast.functions.columns import before_month
from spendcast.operators.lines import enriched_log
from spendcast.plans.features import feature_history, full_snapshot
from tests.helpers import GOLDEN, log_frame


def test_each_month_equals_its_own_snapshot(spark):
    log = log_frame(spark, GOLDEN)
    got = feature_history(log, ["2011-11", "2011-12"])
    single = full_snapshot(enriched_log(log.where(before_month(F.col("order_date"), "2011-11"))), log, "2011-11")
    assert sorted(map(str, got.where("year_month = '2011-11'").collect())) == sorted(map(str, single.collect()))

    rows = {(r.customer_id, r.year_month): r for r in got.collect()}
    assert {key: r.label for key, r in rows.items()} == {
        (1, "2011-11"): 1, (2, "2011-11"): 0, (3, "2011-11"): 0,
        (1, "2011-12"): 0, (2, "2011-12"): 1, (3, "2011-12"): 0, (4, "2011-12"): 0,
    }
    # customer 2: lines of 500, -100 (a refund), 100, 20 and 150 before December
    two = rows[2, "2011-12"]
    assert (two.total_sum, two.total_mean, two.total_diff_sum, two.total_diff_max) == (670, 134, -350, 200)
    assert (two.cumsum_total_by_cust_id_sum, two.cumsum_quantity_by_cust_id_mean) == (500 + 400 + 500 + 520 + 670, 6.4)
    assert (two.is_refund_sum, two.refund_total_sum, two.refund_total_cumsum_sum) == (1, 100, 400)
    assert (two.order_id_nunique, two.product_id_nunique) == (4, 3)
    # customer 4: a single line, so nothing to compare it with
    four = rows[4, "2011-12"]
    assert (four.total_sum, four.total_std, four.total_diff_mean, four.order_ts_first) == (600, None, None, 1320105600)
