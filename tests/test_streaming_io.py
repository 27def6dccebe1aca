"""Streaming jobs resume after a stop without losing or doubling lines; batch writes are idempotent."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendcast.jobs import evaluation, lines
from spendcast.operators import months
from spendcast.sources.tables import read_log
from spendcast.streaming import ingest, monthly_totals


@pytest.fixture(scope="module")
def landing(odd_dir):
    """The odd table cut into arrival-ordered files, with copies re-delivered in a later file."""
    table = pq.read_table(os.path.join(odd_dir, "order_lines.parquet"))
    table = table.sort_by([("loaded_at", "ascending"), ("line_id", "ascending")])
    size = table.num_rows // 4 + 1
    chunks = [table.slice(start, size) for start in range(0, table.num_rows, size)]
    copies = table.take(list(range(0, table.num_rows, max(1, table.num_rows // 200))))
    folder = tempfile.mkdtemp(prefix="landing-")
    return folder, chunks, copies


def _drop(folder, name, table):
    pq.write_table(table, os.path.join(folder, name))


def test_ingest_resumes_without_duplicates(spark, odd_dir, landing):
    folder, chunks, copies = landing
    work = tempfile.mkdtemp(prefix="ingest-")
    table, ckpt = f"{work}/log", f"{work}/ckpt"
    _drop(folder, "part-0.parquet", chunks[0])
    _drop(folder, "part-1.parquet", chunks[1])
    ingest.ingest(spark, folder, table, ckpt, "part-*.parquet", max_files_per_trigger=1)
    first = ingest.read_ingested(spark, table).count()
    for i, chunk in enumerate(chunks[2:], start=2):
        _drop(folder, f"part-{i}.parquet", chunk)
    _drop(folder, "part-9.parquet", copies)
    ingest.ingest(spark, folder, table, ckpt, "part-*.parquet", max_files_per_trigger=1)
    ingest.ingest(spark, folder, table, ckpt, "part-*.parquet", max_files_per_trigger=1)
    got = ingest.read_ingested(spark, table)
    want = read_log(spark, odd_dir)
    assert 0 < first < got.count()
    assert got.count() == got.select("line_id").distinct().count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_monthly_totals_equal_period_totals(spark, odd_dir, landing):
    folder, chunks, copies = landing
    state, ckpt = tempfile.mkdtemp(prefix="state-"), tempfile.mkdtemp(prefix="ckpt-")
    monthly_totals.track(spark, folder, state, ckpt, "part-*.parquet", max_files_per_trigger=2)
    got = monthly_totals.current_totals(spark, state)
    want = months.period_totals(read_log(spark, odd_dir)).select(
        "customer_id", "period", F.col("total").cast("decimal(28,2)").alias("total"), "n_lines"
    )
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_load_is_idempotent(spark, odd_dir):
    table = os.path.join(tempfile.mkdtemp(prefix="log-"), "log")
    once = lines.load_order_lines(spark, odd_dir, table).count()
    twice = lines.load_order_lines(spark, odd_dir, table).count()
    assert once == twice == read_log(spark, odd_dir).count()


def test_load_starts_after_a_stop_before_the_first_commit(spark, odd_dir):
    table = os.path.join(tempfile.mkdtemp(prefix="log-"), "log")
    os.makedirs(os.path.join(table, "_temporary", "0"))
    assert lines.load_order_lines(spark, odd_dir, table).count() == read_log(spark, odd_dir).count()


def test_log_run_appends(spark, sf_dir):
    table = os.path.join(tempfile.mkdtemp(prefix="runs-"), "runs")
    first = evaluation.log_run(spark, sf_dir, table).collect()
    second = evaluation.log_run(spark, sf_dir, table).collect()
    assert len(first) == len(second) == 2
    assert spark.read.parquet(table).count() == 4
    assert {r.run_name for r in first} == {"gbt_oof_10", "mlp_oof_5"}
    assert all(r.params["folds"] in ("10", "5") for r in first)


def test_cleaning_splits_the_log(spark, odd_dir):
    log = read_log(spark, odd_dir)
    kept = lines.clean_order_lines(spark, odd_dir).select("line_id")
    rejected = lines.reject_price_outliers(spark, odd_dir).select("line_id")
    assert kept.count() + rejected.count() == log.count()
    assert kept.join(rejected, "line_id").count() == 0
