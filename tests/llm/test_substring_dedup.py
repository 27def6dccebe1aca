import hashlib
import random
import re

from spendcast.llm import substring_dedup
from spendcast.llm.common import WORD_PATTERN
from spendcast.llm.substring_dedup import LEAST_WORDS, document_repeats, without_repeats


def brute_force(rows):
    first, words = {}, {key: re.findall(WORD_PATTERN, text or "") for key, text in rows}
    spans = {key: [tuple(w[i : i + LEAST_WORDS]) for i in range(len(w) - LEAST_WORDS + 1)] for key, w in words.items()}
    for key, found in spans.items():
        for span in found:
            first[span] = min(key, first.get(span, key))
    out = {}
    for key, found in spans.items():
        gone = {i + k for i, span in enumerate(found) if first[span] < key for k in range(LEAST_WORDS)}
        out[key] = (len(words[key]), len(gone), " ".join(w for i, w in enumerate(words[key]) if i not in gone))
    return out


def test_documents(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    want = {key: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for key, (n, gone, kept) in brute_force(rows).items()}
    assert {r[0]: tuple(r[1:]) for r in document_repeats(spark, odd_dir).collect()} == want


def test_planted_runs(spark, monkeypatch):
    """Made-up texts that share runs of 11 to 30 words at any place."""
    monkeypatch.setattr(substring_dedup, "RANGE_BYTES", 3000)
    monkeypatch.setattr(substring_dedup, "GROUP_BYTES", 5000)
    rng = random.Random(1)
    words = lambda n: [f"w{rng.randrange(3000)}é" for _ in range(n)]
    runs = [words(n) for n in range(11, 31)]
    rows = []
    for key in range(-20, 200):
        text = [w for _ in range(rng.randint(0, 4)) for w in words(rng.randint(0, 20)) + rng.choice(runs)]
        rows.append((key, "".join(w + rng.choice([" ", "\n", "  "]) for w in text)))
    rows += [(500, None), (501, ""), (502, rows[50][1]), (503, "a " * 40), (504, "a " * 14)]
    df = spark.createDataFrame(rows, "key long, text string").selectExpr("key", "text", "1 as id", "2 as group")
    assert {r.key: (r.n_words, r.n_removed, r.kept) for r in without_repeats(df.repartition(3), "key").collect()} == brute_force(rows)
    assert without_repeats(df.limit(0), "key").count() == 0
    assert without_repeats(spark.createDataFrame([(None, "a b")], "key long, text string"), "key").collect()[0][:] == (None, 2, 0, "a b")
