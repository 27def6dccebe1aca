"""Hashes of words and word sequences, computed for many texts at once.

Words are runs of anything but ASCII white space, so equal word sequences have
equal hashes however the words are spaced.  A word's hash is a polynomial over
random values of its UTF-8 bytes; prefix sums give the hashes of all words of a
batch without a loop over words.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

#: Texts are hashed in pieces of about this many bytes, cut between words.
PIECE_BYTES = 1 << 17
_SPACES = bytes([0x20, *range(0x09, 0x0E)])
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_STEP = 0x9E3779B97F4A7C15
_WORD = 1 << 64


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse modulo 2^64."""
    ups = np.full(size, _STEP, dtype=np.uint64)
    downs = np.full(size, pow(_STEP, -1, _WORD), dtype=np.uint64)
    ups[0] = downs[0] = 1
    return np.cumprod(ups), np.cumprod(downs)


@lru_cache(maxsize=8)
def _byte_values(seed: int, lower: bool) -> np.ndarray:
    values = np.random.default_rng([11, seed]).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[list(_SPACES)] = 0
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@lru_cache(maxsize=8)
def _breaks(marks: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(_SPACES + marks))


def _piece_hashes(data: bytes, seeds: tuple[int, ...], lower: bool, marks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (one row per seed) and starts of the words of `data`, which ends in white space."""
    codes = np.frombuffer(data, dtype=np.uint8)
    space = _breaks(marks)[codes]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    ups, downs = _powers(1 << max(10, (len(codes)).bit_length()))
    out = np.empty((len(seeds), len(starts)), dtype=np.uint64)
    for row, seed in enumerate(seeds):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_byte_values(seed, lower)[codes] * ups[: len(codes)])])
        out[row] = mixed((sums[ends] - sums[starts]) * downs[starts])
    return out, starts


def word_hashes(
    texts: list[str | None], seeds: tuple[int, ...] = (0,), lower: bool = False, marks: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, one row per seed, and each text's word count.

    `lower` reads A-Z as a-z and leaves other letters alone; the ASCII characters in
    `marks` separate words as white space does.  Null texts have no words.
    """
    joined = b"".join((text or "").encode() + b"\n" for text in texts)
    lengths = np.array([len((text or "").encode()) + 1 for text in texts], dtype=np.int64)
    hashes, starts, at = [], [], 0
    while at < len(joined):
        cut = _SPACE.search(joined, min(at + PIECE_BYTES, len(joined) - 1)).end()
        found, places = _piece_hashes(joined[at:cut], seeds, lower, marks)
        hashes.append(found)
        starts.append(places + at)
        at = cut
    if not hashes:
        return np.zeros((len(seeds), 0), np.uint64), np.zeros(0, np.int64)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return np.concatenate(hashes, axis=1), np.diff(np.searchsorted(np.concatenate(starts), bounds))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of `length` consecutive words (fewer results than words)."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, dtype=np.uint64)
    for place in range(length):
        total = total * np.uint64(_STEP) + words[place : place + count]
    return mixed(total)


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a shorter text is one shingle, an empty one has none."""
    return np.unique(sequence_hashes(words, min(length, len(words)))) if len(words) else words[:0]
