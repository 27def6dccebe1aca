import numpy as np

from spendcast.llm.sharding import FeistelPermutation, document_shards, shuffle_into_shards


def test_permutation_is_a_bijection_with_an_inverse():
    for size in (1, 2, 3, 17, 1000, 4097):
        permutation = FeistelPermutation(size, seed=3)
        out = permutation.apply(np.arange(size))
        assert sorted(out) == list(range(size))
        assert (permutation.invert(out) == np.arange(size)).all()


def test_shards_are_even_gapless_and_independent_of_layout(spark):
    rows = [(i % 40 if i % 7 else None, f"text {i}") for i in range(103)]
    df = spark.createDataFrame(rows, "key long, text string")
    a = {tuple(r) for r in shuffle_into_shards(df, ["key", "text"], 5).select("key", "text", "shard", "slot").collect()}
    b = {tuple(r) for r in shuffle_into_shards(df.repartition(7), ["key", "text"], 5).select("key", "text", "shard", "slot").collect()}
    assert a == b and len(a) == 103
    for shard in range(5):
        slots = sorted(r[3] for r in a if r[2] == shard)
        assert slots == list(range(len(slots))) and len(slots) in (20, 21)


def test_no_rows(spark):
    df = spark.createDataFrame([], "key long")
    assert shuffle_into_shards(df, ["key"], 4).count() == 0


def test_documents_with_nulls_and_repeats(spark, odd_dir):
    out = document_shards(spark, odd_dir).toPandas()
    assert len(out) == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    counts = out.groupby("shard").size()
    assert counts.max() - counts.min() <= 1
    assert (out["size"] >= 1).all() and out["text_crc32"].notna().all()
