import random
import re

from spendcast.llm import terms
from spendcast.llm.license_scan import COUNTED, NOTICES, STATEMENTS, LicenseIndex, document_licenses, find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_places(text, phrases):
    """Every phrase compared with every place of the text."""
    words = words_of(text)
    return sorted((i, p) for p in phrases for i in range(len(words)) if words[i : i + len(p.split())] == p.split())


def test_statements_equal_a_comparison_everywhere(spark, monkeypatch):
    """Made-up texts of licence words in random order, whole statements among them, and odd rows."""
    monkeypatch.setattr(terms, "PIECE_BYTES", 200)
    rng = random.Random(4)
    pool = sorted({w for p in STATEMENTS for w in p.split()}) + ["École", "x"]
    docs = []
    for key in range(150):
        parts = [rng.choice(list(STATEMENTS)) if rng.random() < 0.3 else rng.choice(pool) for _ in range(rng.randint(0, 80))]
        docs.append((key, rng.choice([" ", "-", ", "]).join(parts).title() if key % 2 else "\n".join(parts)))
    docs += [(200, None), (201, ""), (202, "CC BY-NC" * 3), (203, "cc by nc cc by nc " * 2000), (3, "Under the MIT License")]
    df = spark.createDataFrame([(k, t, "x", 2) for k, t in docs], "doc_id long, text string, labels string, score int")
    found = {(r.doc_id, r.n_words): r for r in find_licenses(df, "doc_id").collect()}
    assert len(found) == len(docs)
    for key, text in docs:
        row, want = found[key, len(words_of(text))], plain_places(text, STATEMENTS)
        assert sorted((s.first_word, s.phrase) for s in row.statements) == want
        assert set(row.labels) >= {STATEMENTS[p] for _, p in want} and (row.score > 0) == bool(row.labels)


def test_notices_are_found_with_changes_and_need_their_key_phrases():
    index = LicenseIndex({})
    filler = "some other words of a file that says nothing about it"
    for label, text, keys in NOTICES:
        assert label in index.scan(f"{filler}\n# {text}\n{filler}")[2]
        words = text.split()
        changed = " ".join(words[:1] + ["really"] + words[1:])
        assert index.scan(f"{filler} {changed} {filler}")[2][label] == 1.0
        gone = " ".join(w for w in words_of(text) if w not in keys[0].split())
        assert label not in index.scan(f"{filler} {gone} {filler}")[2]
    assert index.scan(filler) == (11, [], {})


def test_long_texts_are_scanned_across_pieces(monkeypatch):
    text = "word " * 50 + NOTICES[0][1] + " word" * 50 + " under the MIT license"
    whole = LicenseIndex({}).scan(text)
    for size in (5, 60, 300):
        monkeypatch.setattr(terms, "PIECE_BYTES", size)
        assert LicenseIndex({}).scan(text) == whole


def test_licenses_of_a_folder(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = document_licenses(spark, odd_dir).collect()
    assert len(rows) == len(texts) and sum(r.n_base for r in rows) > 0
    for r in rows:
        want = plain_places(texts[r.doc_id], COUNTED)
        ends = (want[0][0], want[-1][0]) if want else (None, None)
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words_of(texts[r.doc_id])), len(want), *ends)
        assert r.base_labels == ",".join(sorted({STATEMENTS[p] for _, p in want}))
        assert set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} and 0 <= r.score <= 1
