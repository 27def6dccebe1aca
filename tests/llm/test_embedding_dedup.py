import numpy as np
import pytest

from spendcast.llm import embedding_dedup
from spendcast.llm.embedding_dedup import near_duplicate_vectors, similar_vectors


def brute_force(rows, cosine=0.98):
    rows = {key: (label, vector) for key, vector, label in rows}
    unit = {}
    for key, (label, vector) in rows.items():
        if label is not None and vector and None not in vector and np.isfinite(vector).all() and np.any(vector):
            x = np.array(vector, float)
            unit[key] = x / np.linalg.norm(x)
    links = {key: [o for o in unit if o != key and rows[o][0] == rows[key][0] and len(unit[o]) == len(unit[key]) and unit[o] @ unit[key] >= cosine] if key in unit else [] for key in rows}
    out = {}
    for key in sorted(rows):
        todo = [key] if key not in out else []
        while todo:
            at = todo.pop()
            if at not in out:
                out[at] = key
                todo += links[at]
    return {key: (len(links[key]), out[key], out[key] == key) for key in rows}


def found(df):
    return {r[0]: (r.n_links, r.component_id, r.kept) for r in df.collect()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_embeddings(spark, odd_dir, folder):
    path = odd_dir.replace("odd", folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert found(near_duplicate_vectors(spark, path)) == brute_force(rows)


def test_groups_in_parts_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PART_VECTORS", 20)
    rng = np.random.default_rng(5)
    rows = []
    for centre in rng.normal(size=(4, 12)):
        rows += [(centre + rng.normal(size=12) * rng.choice([0.05, 0.12, 0.3])) * rng.choice([1, 7]) for _ in range(70)]
    rows = [(i, x.tolist(), i % 2) for i, x in enumerate(rows)]
    rows += [(500 + i, rows[3][1], 1) for i in range(45)]
    odd = [None, [], [0.0] * 12, [1.0, None], [float("nan")] * 12, [float("inf")] * 12, [1.0], [2.0], [-1.0], [1.0, 1.0, 1.0], [1e-100] * 3]
    rows += [(900 + i, x, 1) for i, x in enumerate(odd)] + [(950, rows[3][1], None)]
    df = spark.createDataFrame(rows, "key long, v array<double>, kind int").selectExpr("key", "v", "kind", "1 as id", "2 as links")
    assert found(similar_vectors(df.repartition(3), "key", "v", "kind")) == brute_force(rows)
    assert similar_vectors(df.limit(0), "key", "v", "kind").count() == 0
