"""CSV exports are read record by record, wherever the splits of the files fall."""

from __future__ import annotations

import csv
import io
import random

import pytest

from spendcast.jobs import lines
from spendcast.sources.tables import read_csv_export


@pytest.fixture
def split_bytes(spark):
    """Lets a test choose the size of file splits."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")

    def choose(size):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", 1)

    yield choose
    spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
    spark.conf.set("spark.sql.files.openCostInBytes", before[1])


def made_up_records(rng, count):
    """Fields with quotes, commas, line breaks and blanks at either end."""
    pool = ['"', ",", "\n", "\r\n", " ", "a", "Bé", "\n\n", "x" * 40]
    return [["".join(rng.choice(pool) for _ in range(rng.randint(0, 6))), "z"] for _ in range(count)]


def test_unreadable_records_are_set_aside(spark, tmp_path, split_bytes):
    """Made-up export with values of wrong types and wrong numbers of fields."""
    path = tmp_path / "log.csv"
    path.write_bytes("\r\n".join([
        "order_id,description,quantity,order_date,price,extra",
        '1," ""Cup"", blue\n big ",3,2011-03-27T02:30:00,1.50,e',
        "2,,n/a,2011-03-27T02:30:00,1.50,",
        '3,"",,,,',
        "4,too,few",
        "5,x,1,soon,1.50,",
        "6, Été ,-2,2011-12-01T00:00:00,0.10,e",
        "7,x,1,2011-12-01T00:00:00,0.10,e,more",
    ]).encode())
    split_bytes(30)
    out = str(tmp_path / "out")
    rows = sorted(lines.import_csv_log(spark, str(path), out).collect())
    assert [(r.row_index, r.order_id, r.description, r.quantity, str(r.order_date), str(r.price)) for r in rows] == [
        (0, "1", ' "Cup", blue\n big ', 3, "2011-03-27 02:30:00", "1.50"),
        (2, "3", "", None, "None", "None"),
        (5, "6", " Été ", -2, "2011-12-01 00:00:00", "0.10"),
    ]
    rejected = spark.read.schema("row_index long, record string").option("recursiveFileLookup", "true").parquet(f"{out}/rejected").collect()
    assert sorted(tuple(r) for r in rejected) == [
        (1, "2,,n/a,2011-03-27T02:30:00,1.50,"), (3, "4,too,few"), (4, "5,x,1,soon,1.50,"), (6, "7,x,1,2011-12-01T00:00:00,0.10,e,more")]


def test_readable_records_are_stored_without_their_text(spark, tmp_path):
    # made up for the test: the second record has an unreadable quantity
    (tmp_path / "log.csv").write_text("order_id,quantity\n1,5\n2,n/a\n3,7\n")
    readable, others = read_csv_export(spark, str(tmp_path / "log.csv"))
    assert sorted(r.row_index for r in readable.collect()) == [0, 2]
    kept = spark.read.parquet(*readable.inputFiles(), *others.inputFiles()).distinct()
    assert [r.record for r in kept.where("record IS NOT NULL").collect()] == ["2,n/a"]
