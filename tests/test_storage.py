"""How intermediates are stored, and how lines are laid out for the steps that read them."""

import re

from pyspark.sql import functions as F

from spendcast.operators import lines, profiles
from spendcast.sources import tables
from spendcast.sources.storage import checkpointed
from spendcast.sources.tables import distinct_lines
from tests.helpers import GOLDEN, log_frame


def test_checkpoint_reads_only_the_columns_asked_for(spark):
    df = spark.range(100).select("id", (F.col("id") % 7).alias("a"), F.lit("x").alias("b"))
    kept = checkpointed(df)
    assert kept.schema.names == df.schema.names and kept.count() == 100
    plan = kept.select("a")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReadSchema: struct<a:bigint>", plan)


def test_enriched_log_shuffles_whole_lines_once(spark):
    plan = lines.enriched_log(log_frame(spark, GOLDEN))._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    exchanges = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (\[.*\])", plan)
    assert len([columns for columns in exchanges if "description#" in columns]) == 1


def test_lines_of_a_customer_are_together_unless_they_are_many(spark):
    made = [(i, str(i), "A", 1 if i % 2 else i, "2011-07-04 12:00:00", 1, 1, 1) for i in range(400)]
    history = lines.enriched_history(log_frame(spark, made + [(1000 + i, "x", "B", 2, "2011-07-05 12:00:00", 1, 1, 1) for i in range(5)]))
    placed = history.select("customer_id", F.spark_partition_id().alias("part"))
    parts = placed.groupBy("customer_id").agg(F.countDistinct("part").alias("parts"), F.count("*").alias("lines"))
    found = {r.customer_id: (r.parts, r.lines) for r in parts.collect()}
    assert found[2] == (1, 6) and found[1][1] == 200


def test_copies_are_collapsed_after_lines_are_dealt_by_number(spark):
    log = log_frame(spark, GOLDEN + GOLDEN[:3])
    distinct = distinct_lines(log)
    assert distinct.count() == len(GOLDEN)
    plan = distinct._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(line_id#\d+L, \d+\)", plan)) == plan.count("Exchange") == 1


def test_no_task_compares_more_lines_in_a_longer_log(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_LINES", 50)
    log = log_frame(spark, [(i, "o", "A", 1, "2011-07-04 12:00:00", 1, 1, 1) for i in range(2000)] * 2)
    sizes = distinct_lines(log).groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
    assert sizes[0] == 2000 and sizes[1] <= 60


def test_totals_of_ordered_scans_are_stored_before_the_rows_are_shuffled(spark):
    log = log_frame(spark, GOLDEN)
    plan = lines.enriched_log(log)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan


def test_lines_for_the_wide_profile_carry_no_wide_decimals(spark):
    log = log_frame(spark, GOLDEN)
    history = lines.enriched_history(log, profiles.wide_columns())
    assert not [name for name, kind in history.dtypes if kind.startswith("decimal")]
    rows = lambda enriched: sorted(map(repr, profiles.wide_profile(enriched).collect()))
    assert rows(history) == rows(lines.enriched_history(log))


def test_small_partitions_of_lines_are_not_merged_past_the_bound(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_LINES", 600)
    log = log_frame(spark, [(i, "o", "A", 1, "2011-07-04 12:00:00", 1, 1, 1) for i in range(2000)] * 2)
    sizes = distinct_lines(log).groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
    assert sizes[0] == 2000 and sizes[1] <= 600
