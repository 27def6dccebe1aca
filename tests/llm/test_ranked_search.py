import math
import random
import re
from collections import Counter

import numpy as np

from spendcast.llm import ranked_search, terms
from spendcast.llm.ranked_search import ImpactLists, benchmark_matches, best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_ranks(docs, items, wanted=10):
    """Every document scored for every item."""
    counts = [(key, Counter(terms_of(text))) for key, text in docs]
    counts = [(key, c) for key, c in counts if c]
    total = sum(c.total() for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    out = []
    for item, text in items:
        scored = []
        for key, c in counts:
            m = 100 - 75 + (75 * c.total() * len(counts)) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m))
                for t in terms_of(text) if c[t]
            )
            scored += [(-score, key)] if score > 0 else []
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:wanted], 1)]
    return sorted(out)


def test_ranks_equal_full_scoring(spark, monkeypatch):
    """Made-up texts with frequent and rare words, many equal ones, and odd rows."""
    monkeypatch.setattr(ranked_search, "SEGMENT_ENTRIES", 300)
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", 600)
    monkeypatch.setattr(terms, "PIECE_BYTES", 20)
    rng = random.Random(3)
    pool = ["the", "of", "Éa", "éa", "x1", "B_b", "ı"] + [f"w{i}" for i in range(60)]
    words = lambda n: " ".join(rng.choice(pool[:8] if rng.random() < 0.5 else pool) for _ in range(n))
    docs = [(i, words(rng.randint(1, 30))) for i in range(300)] + [(1000 + i, "the same text, w5 again") for i in range(25)]
    docs += [(2000, None), (2001, ""), (2002, " -- "), (2003, words(3000)), (5, "w5 w5 the")]
    items = [(i, words(rng.randint(1, 12))) for i in range(40)] + [(50, "w5"), (51, "unheard"), (52, None), (53, ""), (54, "the the w7 w7")]
    df = spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, score int").repartition(4)
    asked = spark.createDataFrame(items + [(50, "w5")], "item_id long, text string")
    found = best_documents(df, "doc_id", asked, "item_id", wanted=7)
    assert sorted(tuple(r) for r in found.collect()) == plain_ranks(docs, items, 7)


def test_reading_stops_at_the_bound():
    """One made-up document stands out in both lists, so the others are not read."""
    count = 5000
    ids, factors = np.arange(count), np.full(count, 100)
    times = np.ones((count, 2), dtype=np.int64)
    times[7] = 50
    lists = ImpactLists(ids, np.full(count, 2), np.tile([0, 1], count), times.ravel(), factors, np.array([900, 700]))
    read = []
    lists.ids = type("Seen", (np.ndarray,), {"__getitem__": lambda self, rows: read.append(len(rows)) or np.asarray(self)[rows]})(count, dtype=np.int64, buffer=ids.copy())
    scores, found = lists.best(np.array([0, 1]), np.array([1, 1]), 1, np.zeros(0, np.int64), np.zeros(0, np.int64))
    assert found.tolist() == [7] and scores[0] > 0 and sum(read) < 200


def test_no_documents_or_no_queries(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "three")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert best_documents(docs, "doc_id", none, "item_id").count() == 0
    items = spark.createDataFrame([(1, "one"), (None, "two")], "item_id long, text string")
    assert best_documents(docs.where("false"), "doc_id", items, "item_id").count() == 0
    assert [tuple(r)[:3] for r in best_documents(docs, "doc_id", items, "item_id").collect()] == [(1, 1, 1)]


def test_matches_of_a_folder(spark, odd_dir):
    read = lambda name, key: [(r[key], r.text) for r in spark.read.parquet(f"{odd_dir}/{name}.parquet").collect() if r[key] is not None]
    want = plain_ranks(read("documents", "doc_id"), read("benchmark", "item_id"))
    assert sorted(tuple(r) for r in benchmark_matches(spark, odd_dir).collect()) == want
