import random
import re

import numpy as np

from spendcast.llm import decontamination
from spendcast.llm.decontamination import build_indexes, document_leaks, leaked_items, split_item


def test_split_item():
    assert split_item("Which one? \nThis one.") == ("Which one? \n", "This one.")
    assert split_item("One. Two three. Four") == ("One. Two three. ", "Four")
    assert split_item("only a question") == ("only a question", "")


def test_leaks_equal_a_search_for_whole_items(spark, odd_dir):
    plain = lambda text: " ".join(re.findall(r"\w+", text.lower()))
    docs = [(r.doc_id, f" {plain(r.text or '')} ") for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    items = [(r.item_id, f" {plain(r.text)} ") for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect() if r.text]
    want = {(d, i) for d, text in docs for i, item in items if item in text and len(item.split()) >= 8}
    assert len(want) > 5
    found = {(r.doc_id, r.item_id) for r in document_leaks(spark, odd_dir).collect()}
    assert found == want


def test_changed_copies_and_odd_rows(spark, monkeypatch):
    """Made-up items planted whole, changed in places, or in part, at any place of a document."""
    monkeypatch.setattr(decontamination, "INDEX_CHARS", 3000)
    rng = random.Random(1)
    pool = [f"w{i}" for i in range(400)]
    words = lambda n: [rng.choice(pool if rng.random() < 0.5 else pool[:12]) for _ in range(n)]
    items = {i: words(rng.randint(12, 90)) for i in range(60)}
    rows, want = [], set()
    for key in range(300):
        item = rng.randrange(60)
        text = list(items[item])
        kind = key % 4
        if kind == 1:  # one word of the question changed
            text[len(text) // 3] = "other"
        if kind == 2:
            text = text[: len(text) // 2]
        if kind == 3:
            text = []
        if kind == 0 or kind == 1 and len(text) >= 40:
            want.add((key, item))
        rows.append((key, " ".join(words(rng.randint(0, 500)) + text + words(rng.randint(0, 500))).upper()))
    rows += [(900, None), (901, ""), (902, "w1"), (None, "w1 w2")]
    docs = spark.createDataFrame(rows, "key long, text string").selectExpr("key", "text", "text as item_id", "1 as id")
    listed = [(i, " ".join(w)) for i, w in items.items()] + [(70, None), (None, "x"), (71, "w1 w2 w3"), (72, "")]
    found = leaked_items(docs, "key", spark.createDataFrame(listed, "item long, text string"), "item")
    pairs = {(r.key, r.item_id) for r in found.collect()}
    assert want <= pairs
    assert not {p for p in pairs if p[0] % 4 in (2, 3) and p[1] != 71}
    assert {key for key, item in pairs if item == 71} == {key for key, text in rows if " W1 W2 W3 " in f" {text} "}
    empty = spark.createDataFrame([], "item long, text string")
    assert leaked_items(docs, "key", empty, "item").count() == 0


def test_bounds_lose_no_item():
    rng = np.random.default_rng(3)
    (index,) = build_indexes([(i, " ".join(f"t{w}" for w in rng.zipf(1.3, 40) % 500)) for i in range(200)])
    for _ in range(200):
        terms = np.unique(rng.integers(0, len(index.terms), 60))
        scores = np.zeros(len(index.ids))
        for term in terms:
            here = slice(index.start[term], index.start[term + 1])
            scores[index.item[here]] += index.weight[here]
        assert index.retrieve(terms).tolist() == np.flatnonzero(scores >= 1).tolist()


def test_most_lost_equals_all_choices():
    rng = random.Random(4)
    for _ in range(60):
        weights = [rng.randint(1, 9) for _ in range(rng.randint(5, 11))]
        size = len(weights) - decontamination.SHINGLE_WORDS + 1
        for allowed in range(size):
            best = 0
            for gone in range(1 << len(weights)):
                broken = sum(any(gone >> i & 1 for i in range(at, at + decontamination.SHINGLE_WORDS)) for at in range(size))
                if broken <= allowed:
                    best = max(best, sum(w for i, w in enumerate(weights) if gone >> i & 1))
            assert decontamination.most_lost(np.array(weights, float), allowed) >= best


def test_short_items_leak_whole_or_not_at_all(spark):
    """Made-up questions of a few words beside all texts that hold their words."""
    rng = random.Random(5)
    items = {i: " ".join(rng.choices("abcdefg", k=rng.randint(1, 9))) for i in range(80)}
    docs = {key: " ".join(rng.choices("abcdefgh", k=rng.choice([2, 7, 300, 4000]))) for key in range(60)}
    found = leaked_items(
        spark.createDataFrame(list(docs.items()), "key long, text string"), "key",
        spark.createDataFrame([(i, f"{t[:-1]}{t[-1].upper()}?") for i, t in items.items()], "item long, text string"), "item",
    )
    short = {i: t for i, t in items.items() if len(t.split()) < 8}
    want = {(key, i) for key, text in docs.items() for i, item in short.items() if len(item.split()) > 2 and f" {item} " in f" {text} "}
    assert len(want) > 100
    assert {(r.key, r.item_id) for r in found.collect() if r.item_id in short} == want
