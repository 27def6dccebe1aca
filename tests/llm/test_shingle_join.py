import random
import re

import numpy as np
import pytest

from spendcast.llm import shingle_join
from spendcast.llm.common import WORD_PATTERN
from spendcast.llm.shingle_join import block_keys, document_groups, likely_keys, rare_shingles, similar_texts


def brute_force(rows, words, percent):
    """Component and set size per id, from all pairs."""
    lower = {c: c + 32 for c in range(65, 91)}
    sets = {}
    for key, text in rows:
        found = re.findall(WORD_PATTERN, (text or "").translate(lower))
        size = min(words, len(found))
        sets[key] = {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set()
    root = {key: key for key in sets}
    where = {}
    for key in sorted(sets):
        near = {other for shingle in sets[key] for other in where.get(shingle, ())}
        for other in near:
            shared = len(sets[key] & sets[other])
            if 100 * shared >= percent * (len(sets[key]) + len(sets[other]) - shared):
                a, b = sorted((root[key], root[other]))
                root = {k: a if r == b else r for k, r in root.items()} if a != b else root
        for shingle in sets[key]:
            where.setdefault(shingle, []).append(key)
    return {key: (len(sets[key]), root[key]) for key in sets}


def found(df):
    return {r[0]: (r.n_shingles, r.component_id) for r in df.collect()}


@pytest.mark.parametrize("percent", [85, 90])
def test_similar_sets_share_a_key(percent):
    rng = np.random.default_rng(1)
    for size in [9, 10, 11, 15, 19, 20, 40, 100, 700] * 60:
        base = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        drop = rng.integers(0, size // 8 + 1)
        other = np.concatenate([base[drop:], rng.integers(0, 1 << 63, rng.integers(0, size // 8 + 1), dtype=np.uint64)])
        shared = size - drop
        if shared * 100 >= percent * (size + len(other) - shared) and drop + len(other) - shared:
            assert set(block_keys(np.unique(base), percent).tolist()) & set(block_keys(np.unique(other), percent).tolist())


@pytest.mark.parametrize("size", [5, 10, 30, 80, 300, 2000])
def test_less_similar_sets_very_likely_share_a_key(size):
    """Sets four fifths alike: one holds the other, or each has shingles of its own."""
    rng, met = np.random.default_rng(3), 0
    for turn in range(400):
        base = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        own = size // 9 if turn % 2 else 0
        other = np.concatenate([base[own or size // 5 :], rng.integers(0, 1 << 63, own, dtype=np.uint64)])
        met += bool(set(likely_keys(np.unique(base), 80).tolist()) & set(likely_keys(np.unique(other), 80).tolist()))
    assert met >= 392


@pytest.mark.parametrize("keys_of", [lambda s: block_keys(s, 90), lambda s: likely_keys(s, 80)])
def test_unrelated_sets_share_no_key(keys_of):
    """Chance ties would join most texts of a large corpus into one group to compare."""
    rng = np.random.default_rng(5)
    keys = [np.unique(keys_of(np.unique(rng.integers(0, 1 << 63, 300, dtype=np.uint64)))) for _ in range(3000)]
    assert len(np.unique(np.concatenate(keys))) == sum(map(len, keys))


@pytest.mark.parametrize("paired", [256, 1])
def test_no_link_at_the_threshold_is_missed(spark, monkeypatch, paired):
    """Made-up texts and their first four fifths; no block is equal in both, only the rarest shingles are."""
    monkeypatch.setattr(shingle_join, "PAIRED_TEXTS", paired)
    monkeypatch.setattr(shingle_join, "likely_keys", lambda shingles, percent: shingles[:0])
    common = [f"c{i}" for i in range(30)]
    texts = {i: [f"t{i}w{j}" for j in range(64 + 10 * i)] + common for i in range(30)}
    rows = [(i, " ".join(words)) for i, words in texts.items()]
    rows += [(100 + i, " ".join(words[: (len(words) - 4) * 4 // 5 + 4 + (len(words) % 5 != 4)])) for i, words in texts.items()]
    rows += [(300, None), (301, ""), (302, "one"), (303, "ONE")]
    result = similar_texts(spark.createDataFrame(rows, "key long, text string"), "key").collect()
    assert {r.key: (r.n_shingles, r.component_id) for r in result} == brute_force(rows, 5, 80)
    assert sum(r.key - r.component_id == 100 for r in result) == 30


def test_alike_sets_share_a_rare_shingle():
    rng = np.random.default_rng(8)
    frequency = rng.integers(0, 9, shingle_join.COUNT_CELLS).astype(np.uint8)
    for size in [1, 2, 5, 9, 10, 44, 45, 300] * 40:
        base = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        own = size // 9 if rng.random() < 0.5 else 0
        other = np.concatenate([base[own or size // 5 :], rng.integers(0, 1 << 63, own, dtype=np.uint64)])
        assert len(np.intersect1d(*(rare_shingles(np.unique(s), frequency, 80) for s in (base, other))))


def test_shortened_texts_link(spark):
    """Made-up texts and their first six sevenths, whose sizes alone keep them below nine tenths."""
    texts = {i: [f"t{i}w{j}" for j in range(30 + 13 * i)] for i in range(40)}
    rows = [(i, " ".join(words)) for i, words in texts.items()]
    rows += [(100 + i, " ".join(words[: len(words) * 6 // 7])) for i, words in texts.items()]
    groups = {r.key: r.component_id for r in similar_texts(spark.createDataFrame(rows, "key long, text string"), "key").collect()}
    assert groups == {key: key % 100 for key, _ in rows}


def test_groups_equal_brute_force(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert found(document_groups(spark, odd_dir)) == brute_force(rows, 3, 90)


def test_large_group_in_parts(spark, monkeypatch):
    """Variants of one text around the threshold, compared in several parts."""
    monkeypatch.setattr(shingle_join, "PART_SHINGLES", 4000)
    rng = random.Random(2)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(rng.choice(["x", "y"]) if rng.random() < 0.02 else w for w in base)) for i in range(8, 260)]
    rows += [(300, None), (301, ""), (302, " \t"), (303, "one"), (304, "ONE"), (305, "one two"), (306, "É a b c"), (307, "é a b c")]
    df = spark.createDataFrame(rows, "id long, text string").withColumnRenamed("id", "key").selectExpr("key", "text", "text as group", "1 as id")
    assert found(similar_texts(df.repartition(5), "key", words=3, percent=90)) == brute_force(rows, 3, 90)


def test_less_similar_texts_link_too(spark):
    """Made-up texts of 200 words with one changed: 97 in 103 three-word sets, fewer shared with ten changes."""
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(f"x{i}" if changed and at % (200 // changed) == 7 else w for at, w in enumerate(base))) for i, changed in enumerate([0, 1, 3, 20])]
    found = {r.key: r.component_id for r in similar_texts(spark.createDataFrame(rows, "key long, text string"), "key").collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 3}


def test_rows_without_a_key_tie_nothing_and_cut_nothing(spark):
    rows = [(9, "the same few words"), (None, "the same few words"), (5, "the same few words")]
    found = similar_texts(spark.createDataFrame(rows, "key long, text string").coalesce(1), "key").collect()
    assert {r.key: r.component_id for r in found} == {5: 5, 9: 5} and len(found) == 2


def test_no_rows(spark):
    assert similar_texts(spark.createDataFrame([], "key long, text string"), "key").count() == 0
