"""Splits, quantile scaling and linear transforms against NumPy brute force."""

from __future__ import annotations

import numpy as np
import pytest

from spendcast.jobs import labels
from spendcast.jobs import models as models_jobs
from spendcast.plans import preprocess


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(3)
    rows = [(int(i), int(rng.random() < 0.13)) for i in range(6000)]
    return spark.createDataFrame(rows, "customer_id long, label int")


def _sklearn_like_scale(train_col, values, n_quantiles=1000):
    x = np.asarray([v for v in train_col if v is not None], dtype=float)
    k = min(n_quantiles, len(x))
    refs = np.linspace(0, 1, k)
    q = np.percentile(x, refs * 100)
    v = np.asarray(values, dtype=float)
    out = 0.5 * (np.interp(v, q, refs) - np.interp(-v, -q[::-1], -refs[::-1]))
    out[v == q[-1]] = 1.0
    out[v == q[0]] = 0.0
    return out


def test_quantile_scale_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    train_vals = list(np.round(rng.exponential(10, 1500), 1)) + [5.0] * 40 + [None] * 3
    test_vals = list(np.round(rng.exponential(10, 300), 1)) + [-1.0, 1e6, 5.0]
    train = spark.createDataFrame([(i, float(v) if v is not None else None) for i, v in enumerate(train_vals)], "customer_id long, x double")
    test = spark.createDataFrame([(i, float(v)) for i, v in enumerate(test_vals)], "customer_id long, x double")
    tr, te = preprocess.quantile_scale(train, test, ["x"])
    got_te = [r.x for r in te.orderBy("customer_id").collect()]
    want_te = _sklearn_like_scale(train_vals, test_vals)
    assert got_te == pytest.approx(list(want_te), abs=1e-9)
    got_tr = {r.customer_id: r.x for r in tr.collect()}
    assert got_tr[len(train_vals) - 1] is None
    non_null = [v for v in got_tr.values() if v is not None]
    assert min(non_null) == 0.0 and max(non_null) == 1.0


def test_approximate_scaling_stays_close_and_ordered(spark):
    rng = np.random.default_rng(9)
    vals = rng.lognormal(2, 1, 20000)
    train = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "customer_id long, x double")
    exact, _ = preprocess.quantile_scale(train, train, ["x"])
    approx, _ = preprocess.quantile_scale(train, train, ["x"], relative_error=1e-4)
    e = {r.customer_id: r.x for r in exact.collect()}
    a = {r.customer_id: r.x for r in approx.collect()}
    assert max(abs(e[i] - a[i]) for i in e) <= 0.01
    order = sorted(e, key=lambda i: vals[i])
    seq = [a[i] for i in order]
    assert all(x <= y for x, y in zip(seq, seq[1:]))


def test_approximate_median_within_rank_band(spark):
    rng = np.random.default_rng(11)
    vals = rng.normal(0, 1, 10001)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    med = preprocess.column_medians(df, ["x"], relative_error=1e-3)["x"]
    lo, hi = np.quantile(vals, [0.49, 0.51])
    assert lo <= med <= hi


@pytest.fixture(scope="module")
def low_rank(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(400, 3)) @ rng.normal(size=(3, 6)) + np.array([5, -3, 2, 0, 1, 10])
    cols = [f"f{i}" for i in range(6)]
    df = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(base)], ", ".join(["customer_id long"] + [f"{c} double" for c in cols]))
    return df, cols, base


def test_distributed_exact_quantiles_match_numpy(spark):
    from spendcast.plans.quantiles import exact_quantiles

    rng = np.random.default_rng(17)
    a = np.round(rng.normal(0, 5, 5001), 2)
    b = np.concatenate([np.full(3000, 7.0), rng.exponential(1, 2001)])
    rows = [(float(x), float(y) if i % 10 else None) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double")
    probs = {"a": [0.0, 0.1, 0.5, 0.9, 1.0], "b": [0.25, 0.5, 0.999]}
    got = exact_quantiles(df, probs)
    b_vals = np.array([y for x, y in rows if y is not None])
    assert got["a"] == pytest.approx(list(np.percentile(a, [0, 10, 50, 90, 100])), abs=1e-12)
    assert got["b"] == pytest.approx(list(np.percentile(b_vals, [25, 50, 99.9])), abs=1e-12)
    assert exact_quantiles(df.where("a is null"), probs) == {"a": [], "b": []}


def test_split_jobs_cover_the_train_cohort(spark, odd_dir):
    train = {(r["customer_id"], r["label"]) for r in labels.spend_labels(spark, odd_dir, "2011-11").collect()}
    folds = models_jobs.assign_folds(spark, odd_dir).collect()
    assert len(folds) == len(train)
    assert {(r["customer_id"], r["label"]) for r in folds} == train
    held = models_jobs.holdout_split(spark, odd_dir).collect()
    assert sorted(r["customer_id"] for r in held) == sorted(customer for customer, _ in train)
