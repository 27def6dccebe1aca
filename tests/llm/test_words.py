import re

import numpy as np

from spendcast.llm import words
from spendcast.llm.common import WORD_PATTERN


def test_equal_words_have_equal_hashes(monkeypatch):
    monkeypatch.setattr(words, "PIECE_BYTES", 7)
    texts = ["The  cat\nsat", None, "", " \t", "the CAT é É \x1f sat", "x" * 50 + " cat"]
    hashes, counts = words.word_hashes(texts, seeds=(0, 1), lower=True)
    spelled = [w.translate({c: c + 32 for c in range(65, 91)}) for t in texts for w in re.findall(WORD_PATTERN, t or "")]
    assert counts.tolist() == [len(re.findall(WORD_PATTERN, t or "")) for t in texts]
    for row in hashes:
        seen = {}
        for word, value in zip(spelled, row.tolist(), strict=True):
            assert seen.setdefault(word, value) == value
        assert len(set(seen.values())) == len(seen)
    assert not (hashes[0] == hashes[1]).any()


def test_order_counts_in_sequences():
    row = np.array([1, 2, 3, 1, 2, 2, 1], dtype=np.uint64)
    pairs = words.sequence_hashes(row, 2)
    assert len(pairs) == 6 and pairs[0] == pairs[3] and pairs[0] != pairs[5]
    assert len(words.shingle_set(row[:1], 3)) == 1 and len(words.shingle_set(row[:0], 3)) == 0
