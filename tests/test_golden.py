"""Hand-computed results on a tiny log and on small value lists."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spendcast.functions.columns import sample_skew
from spendcast.operators import lines, months, profiles
from spendcast.plans import metrics, preprocess
from tests.helpers import GOLDEN, log_frame

M = "2011-12"


@pytest.fixture(scope="module")
def golden(spark):
    return log_frame(spark, GOLDEN)


def by_customer(df, *cols):
    return {r.customer_id: tuple(r[c] for c in cols) for r in df.collect()}


def test_labels_and_baseline(golden):
    labels = by_customer(months.spend_labels(golden, M), "label")
    assert labels == {1: (0,), 2: (1,), 3: (0,), 4: (0,)}
    base = by_customer(months.baseline_propensity(golden, M), "probability")
    assert base == {1: (1.0,), 2: (0.5,), 3: (0.0,), 4: (0.0,)}


def test_newcomer_included_on_request(golden):
    base = by_customer(months.baseline_propensity(golden, M, include_new=True), "probability")
    assert base[4] == (1.0,)


def test_behaviour_features(golden):
    hist = golden.where(F.col("order_date") < F.lit("2011-12-01 00:00:00").cast("timestamp_ntz"))
    got = by_customer(
        months.behaviour_features(hist, M),
        "over_300_ratio", "compare_quater", "compare_12", "compare_real_12", "mean_spend", "mean_no_spend", "postF",
    )
    want = {
        1: (0.8, 2.0, 460.0, 460.0, 82.1396, 82.1396, 2),
        2: (1 / 3, 0.0, -50.0, 0.0, 41.875, 48.125, -1),
        3: (0.0, 0.0, 0.0, 0.0, -1000.0, -1000.0, 0),
        4: (1.0, 0.0, 0.0, 0.0, 608.75, 608.75, 0),
    }
    assert set(got) == set(want)
    for customer, values in want.items():
        assert got[customer] == pytest.approx(values, abs=1e-4)


def test_monthly_panel_is_dense(golden):
    hist = golden.where(F.col("order_date") < F.lit("2011-12-01 00:00:00").cast("timestamp_ntz"))
    import datetime as dt

    panel = months.monthly_panel(hist, dt.date(2009, 12, 1), dt.date(2011, 11, 1))
    row = panel.agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("s")).first()
    assert row.n == 4 * 24
    assert float(row.s) == 3140.0


def test_refund_only_customer_profile(golden):
    hist = golden.where(F.col("order_date") < F.lit("2011-12-01 00:00:00").cast("timestamp_ntz"))
    wide = profiles.wide_profile(lines.enriched_log(hist)).where("customer_id = 3").first()
    assert wide.total_std is None and wide.total_skew is None
    assert wide.total_diff_sum == 0.0 and wide.order_ts_diff_sum == 0.0
    assert wide.is_refund_sum == 1.0 and wide.refund_total_sum == 100.0


def test_skew_guards(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", 2.0), ("a", 4.0), ("a", 10.0), ("b", 5.0), ("b", 5.0), ("b", 5.0), ("c", 1.0), ("c", 2.0)],
        "g string, x double",
    )
    got = {r.g: r.s for r in df.groupBy("g").agg(sample_skew(F.col("x")).alias("s")).collect()}
    assert got["a"] == pytest.approx(1.469335, abs=1e-6)
    assert got["b"] == 0.0
    assert got["c"] is None


def test_mode_ties_take_smallest(spark):
    rows = [(1, f"2011-{m:02d}-05 10:00:00") for m in (3, 3, 1, 1, 2)]
    log = log_frame(spark, [(i, str(i), "A", c, t, 1, 1, 1) for i, (c, t) in enumerate(rows)])
    row = profiles.modal_month(log).first()
    assert row.month_mode == 1 and row.year_month_mode == "2011-01"


def test_refund_ratio_after_full_refund(spark):
    log = log_frame(spark, [
        (1, "1", "A", 1, "2011-01-01 10:00:00", 1, 100, 100),
        (2, "C2", "A", 1, "2011-01-02 10:00:00", -1, 100, -100),
    ])
    got = {r.line_id: r.refund_ratio for r in lines.running_refund_ratio(log).collect()}
    assert got == {1: 0.0, 2: None}


def test_encoding_uses_shared_sorted_vocabulary(spark):
    train = spark.createDataFrame([(1, "b"), (2, "c")], "customer_id long, v string")
    test = spark.createDataFrame([(3, "a"), (4, "b")], "customer_id long, v string")
    tr, te = preprocess.encode_categories(train, test, ["v"])
    assert sorted((r.customer_id, r.v) for r in tr.collect()) == [(1, 1), (2, 2)]
    assert sorted((r.customer_id, r.v) for r in te.collect()) == [(3, 0), (4, 1)]


def test_median_imputation_from_train(spark):
    train = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 2.0, 4.0, 10.0, None])], "customer_id long, x double")
    test = spark.createDataFrame([(9, None)], "customer_id long, x double")
    tr, te = preprocess.impute_median(train, test, ["x"])
    assert tr.where("customer_id = 4").first().x == 3.0
    assert te.first().x == 3.0


def test_geometric_blend(spark):
    df = spark.createDataFrame([("r", 1, 0, 0.25), ("r", 1, 1, 1.0)], "run_name string, customer_id long, fold int, probability double")
    assert metrics.geometric_blend(df).first().probability == pytest.approx(0.5, abs=1e-12)


def test_auc_and_gini_with_ties(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "label int, probability double")
    row = metrics.roc_auc(df).first()
    assert row.auc == pytest.approx(0.875)
    gini = df.sparkSession.createDataFrame([(row.auc,)], "auc double").select(metrics.gini_from_auc(F.col("auc"))).first()[0]
    assert gini == pytest.approx(0.75)


def test_auc_matches_pair_count_on_many_groups(spark):
    import random

    rng = random.Random(7)
    rows = [(g, rng.randint(0, 1), round(rng.random(), 2)) for g in range(5) for _ in range(200)]
    df = spark.createDataFrame(rows, "g int, label int, probability double")
    got = {r.g: r.auc for r in metrics.roc_auc(df, ["g"]).collect()}
    for g in range(5):
        pos = [p for gg, lab, p in rows if gg == g and lab == 1]
        neg = [p for gg, lab, p in rows if gg == g and lab == 0]
        wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
        assert got[g] == pytest.approx(wins / (len(pos) * len(neg)))


def test_weekly_panel_and_csv_reader(spark, golden, tmp_path):
    import datetime as dt

    from spendcast.sources.tables import read_transactions_csv

    weekly = months.period_totals(golden, grain="week")
    assert float(weekly.agg(F.sum("total")).first()[0]) == float(golden.where("customer_id IS NOT NULL").agg(F.sum("total")).first()[0])
    panel = months.monthly_panel(golden.where("customer_id = 3"), dt.date(2011, 1, 1), dt.date(2011, 12, 1), grain="quarter")
    assert panel.count() == 4
    path = str(tmp_path / "tx")
    golden.select("line_id", "order_id", "product_id", "customer_id", "order_date", "quantity", "price", "total").write.option(
        "header", "true").csv(path)
    back = read_transactions_csv(spark, path)
    assert back.count() == len(GOLDEN)
    assert back.select("line_id", "total").exceptAll(golden.select("line_id", "total")).count() == 0
