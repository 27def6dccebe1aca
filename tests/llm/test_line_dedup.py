import random

import pytest
from pyspark.sql import functions as F

from spendcast.llm.line_dedup import NEAR_FROM_CHARS, band_distance, document_lines, letters, repeated_lines, without_repeated_lines


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def brute_force(rows, edits):
    """The flags of `repeated_lines`, from comparisons of all lines."""
    firsts = {}
    for key, text in sorted(r for r in rows if r[0] is not None and r[1] is not None):
        for at, line in enumerate(text.split("\n")):
            firsts.setdefault(line, (key, at))
    near = set()
    by_length = {}
    for line in firsts:
        by_length.setdefault(len(line), []).append(line)
    for line, first in firsts.items():
        for length in range(len(line) - edits, len(line) + edits + 1):
            for other in by_length.get(length, ()) if min(length, len(line)) >= NEAR_FROM_CHARS else ():
                third = len(line) // 3
                shares = line[:third] in other or line[third : 2 * third] in other or line[2 * third :] in other
                if firsts[other] < first and shares and edit_distance(line, other) <= edits:
                    near.add(line)
                    break
    return {
        key: None if key is None or text is None
        else [not line.strip(" \t\n\v\f\r") or (firsts[line] == (key, at) and line not in near) for at, line in enumerate(text.split("\n"))]
        for key, text in rows
    }


@pytest.mark.parametrize("edits", [1, 3])
def test_band_distance(spark, edits):
    rng = random.Random(edits)
    pairs = []
    while len(pairs) < 300:
        a = "".join(rng.choices("abé🙂", k=rng.randint(edits + 1, 14)))
        b = list(a)
        for _ in range(rng.randint(0, edits + 2)):
            at = rng.randrange(len(b))
            b[at : at + rng.randint(0, 1)] = rng.choices("abé🙂", k=rng.randint(0, 1))
            b = b or ["a"]
        if len(b) > edits and abs(len(a) - len(b)) <= edits:
            pairs.append((a, "".join(b)))
    df = spark.createDataFrame(pairs, "a string, b string").select("a", "b", letters(F.col("a")).alias("x"), letters(F.col("b")).alias("y"))
    for a, b, found in df.select("a", "b", band_distance(F.col("x"), F.col("y"), edits)).collect():
        want = edit_distance(a, b)
        assert found == want if want <= edits else found > edits, (a, b)


@pytest.mark.parametrize("edits", [1, 2])
def test_lines_equal_brute_force(spark, edits):
    """Made-up texts: changed copies of a few lines, short lines, blank lines and odd rows."""
    rng = random.Random(4)
    words = ["alpha", "bet", "gamma", "dé", "épsilon", "zeta", "eta", "to", "🙂"]
    pool = [" ".join(rng.choices(words, k=rng.choice([1, 9, 10, 14]))) for _ in range(25)]
    rows = []
    for key in range(60):
        lines = []
        for _ in range(rng.randint(1, 6)):
            line = list(rng.choice(pool))
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                at = rng.randrange(len(line) + 1)
                line[at : at + rng.randint(0, 1)] = rng.choices("xyz ", k=rng.randint(0, 1))
            lines.append("".join(line))
        rows.append((key, "\n".join(lines)))
    rows += [(100, None), (101, ""), (102, "\n \n\n"), (None, "alpha"), (103, "new\r\nnew\r\nnew"), (104, "one\r\n\r\n\t\r\n\r\n\t\ntwo")]
    df = spark.createDataFrame(rows, "id long, text string").selectExpr("id as key", "text", "text as line", "1 as first", "2 as id")
    found = {r.key: r.kept for r in repeated_lines(df.repartition(3), "key", edits=edits).collect()}
    assert found == brute_force(rows, edits)
    left = {r.key: r.text for r in without_repeated_lines(df, "key", edits=edits).collect()}
    for key, text in rows:
        cut = text if found[key] is None else "\n".join(x for x, keep in zip(text.split("\n"), found[key]) if keep)
        assert left[key] == cut


def test_documents(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    want = {key: [at for at, keep in enumerate(kept) if not keep] if kept else None for key, kept in brute_force(rows, 1).items()}
    assert {r.doc_id: r.removed_lines for r in document_lines(spark, odd_dir).collect()} == want


def test_no_rows(spark):
    assert repeated_lines(spark.createDataFrame([], "key long, text string"), "key").count() == 0
