"""Results that must not depend on the session zone, the files' layout or earlier failures."""

import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from spendcast.jobs import evaluation, streams
from spendcast.jobs.common import append_runs, job_output
from spendcast.operators import lines, quality
from spendcast.plans.preprocess import quantile_scale, shared_vocabulary
from spendcast.plans.quantiles import order_statistics
from spendcast.sources.tables import read_log
from spendcast.streaming import ingest
from tests.helpers import log_frame


@pytest.fixture
def london(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_clock_changes_shift_no_times(spark, london):
    """Clocks in this zone skip 01:00 to 02:00 on 2011-03-27."""
    rows = [(2, "1", "A", 1, "2011-03-27 01:30:00", 1, 10, 10), (1, "2", "A", 1, "2011-03-27 02:15:00", 1, 10, 10), (3, "3", "A", 1, "2011-03-28 09:00:00", 1, 10, 10)]
    log = log_frame(spark, rows)
    times = {r.line_id: r.order_ts for r in lines.line_time_fields(log).collect()}
    assert times == {2: 1301189400, 1: 1301191200 + 900, 3: 1301302800}
    running = {r.line_id: r.cumsum_total_by_cust_id for r in lines.running_by(log, "customer_id").collect()}
    assert [int(running[i]) for i in (2, 1, 3)] == [10, 20, 30]
    assert quality.late_line_report(log).first().max_delay_days == 0


def test_runs_of_all_kinds_share_one_table(spark, sf_dir):
    record = spark.createDataFrame([("other", {"k": "3"}, {"gini": 0.5})], "run_name string, params map<string,string>, metrics map<string,double>")
    table = job_output(spark, sf_dir, "runs")
    for version in ("a", "b"):
        assert append_runs(spark, record, version, table).count() == 1
        assert {r.run_name for r in evaluation.log_run(spark, sf_dir).collect()} == {"gbt_oof_10", "mlp_oof_5"}


def test_streams_read_tables_kept_as_folders(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="folder-table-")
    spark.read.parquet(f"{odd_dir}/order_lines.parquet").repartition(3).write.parquet(f"{folder}/order_lines.parquet")
    got = streams.streaming_log_ingest(spark, folder)
    want = read_log(spark, odd_dir)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    assert streams.streaming_monthly_totals(spark, folder).agg(F.sum("n_lines")).first()[0] == want.where("customer_id is not null and order_date is not null").count()


def test_files_of_a_dead_attempt_are_not_read(spark, odd_dir):
    table = f"{tempfile.mkdtemp(prefix='attempts-')}/log"
    batch = ingest.order_month(read_log(spark, odd_dir))
    ingest.write_batch_once(batch, f"{table}/batch_id=0", "order_month")
    attempt = next(name for name in os.listdir(f"{table}/batch_id=0") if name.startswith("attempt="))
    shutil.copytree(f"{table}/batch_id=0/{attempt}", f"{table}/batch_id=0/attempt=dead", ignore=shutil.ignore_patterns("_SUCCESS"))
    assert ingest.read_ingested(spark, table).count() == batch.count()
    assert ingest.accepted_lines(read_log(spark, odd_dir), table, 1).count() == 0


def test_quality_report_of_no_lines(spark):
    assert {r.line_count for r in quality.data_quality_report(log_frame(spark, [])).collect()} == {0}


def test_one_train_value_splits_the_scale(spark):
    train = spark.createDataFrame([(5.0,)], "x double")
    test = spark.createDataFrame([(4.0,), (5.0,), (6.0,), (None,)], "x double")
    assert [r.x for r in quantile_scale(train, test, ["x"])[1].collect()] == [0.0, 0.0, 1.0, None]


def test_vocabulary_codes_follow_text_order(spark):
    values = [f"{year}-{month:02d}" for year in range(2009, 2012) for month in range(1, 13)]
    frames = [spark.createDataFrame([(v,) for v in some], "m string") for some in (values[::2] + [None], values[1::2])]
    assert {r.value: r.code for r in shared_vocabulary(*frames, "m").collect()} == {v: i for i, v in enumerate(values)}


def test_many_wanted_ranks_cost_no_more_than_looking_them_up(spark):
    train = spark.range(20_000).select((F.col("id") * 7 % 20_000).cast("double").alias("x"))
    begin = time.process_time()
    found = order_statistics(train, {"x": range(20_000)})
    assert found["x"] == {rank: float(rank) for rank in range(20_000)}
    assert time.process_time() - begin < 10
