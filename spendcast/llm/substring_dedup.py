"""Removal of word sequences that an earlier document has, by fixed-block anchors.

A repeat of `LEAST_WORDS` words holds one whole block of seven, whichever way the
earlier document is cut into blocks.  So every document indexes its non-overlapping
blocks and probes the index with every rolling window of seven words.  Around the
hits, windows of `LEAST_WORDS` words are matched exactly, and those that neighbour or
overlap each other make up the maximal repeats.

Windows travel as packed arrays of hashes: one row holds those of many documents
that fall into one range of hash values, which costs a few bytes a window.  Texts
travel compressed, in groups of documents that meet their hits again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.common import WORD_PATTERN, in_small_batches, stored, table
from spendcast.llm.words import sequence_hashes, word_hashes

LEAST_WORDS = 13
BLOCK_WORDS = (LEAST_WORDS + 1) // 2
#: Bytes of text whose windows share a range of hashes, and that form a group of documents.
RANGE_BYTES = 12 << 20
GROUP_BYTES = 6 << 20
_WINDOWS = "part int, groups binary, ids binary, counts binary, prints binary, marks binary"
_NO_KEY = -(1 << 63)


def _windows(words: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and first word of every window that lies within one text."""
    owner = np.repeat(np.arange(len(counts)), counts)
    hashes = sequence_hashes(words, length)
    inside = np.flatnonzero(owner[: len(hashes)] == owner[length - 1 :]) if len(hashes) else np.zeros(0, int)
    return hashes[inside], owner[inside], inside


def _packed(hashes, owner, marks, ids, groups, parts: int, kind: str) -> Iterator[tuple]:
    """One row for each range of hashes, its windows in the order of their texts."""
    part = ((hashes >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    for number in np.flatnonzero(np.diff(bounds)):
        here = order[bounds[number] : bounds[number + 1]]
        texts, counts = np.unique(owner[here], return_counts=True)
        prints = hashes[here].astype(kind)
        yield int(number), groups[texts].tobytes(), ids[texts].tobytes(), counts.astype("u4").tobytes(), prints.tobytes(), np.packbits(marks[here]).tobytes()


def _met(windows: DataFrame, kind: str, earlier: bool) -> DataFrame:
    """By group of documents, the windows that another document has too.

    Only marked windows can be found.  With `earlier`, a window counts where a
    document with a smaller id has it, and otherwise in all documents.
    """

    def match(part: list[tuple]) -> Iterator[tuple]:
        joined = [np.concatenate([np.frombuffer(row[k], dtype) for row in part]) for k, dtype in enumerate(("i4", "i8", "u4", kind))]
        groups, ids, counts, prints = joined
        marks = np.concatenate([np.unpackbits(np.frombuffer(row[4], "u1"), count=len(row[3]) // np.dtype(kind).itemsize) for row in part])
        groups, ids = np.repeat(groups, counts), np.repeat(ids, counts)
        order = np.argsort(prints, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], np.diff(prints[order]) != 0]))
        lowest, highest = np.minimum.reduceat(ids[order], first), np.maximum.reduceat(ids[order], first)
        found = (lowest != highest) & (np.maximum.reduceat(marks[order], first) > 0)
        sizes = np.diff(np.append(first, len(order)))
        hit = np.repeat(found, sizes)
        if earlier:
            hit &= ids[order] > np.repeat(lowest, sizes)
        order = order[hit]
        order = order[np.lexsort((ids[order], groups[order]))]
        for some in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
            if len(some):
                yield int(groups[some[0]]), ids[some].tobytes(), prints[some].tobytes()

    def by_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, rows = None, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.part != part and rows:
                    yield pd.DataFrame(match(rows), columns=["group", "ids", "prints"])
                    rows = []
                part = row.part
                rows.append(row[1:])
        if rows:
            yield pd.DataFrame(match(rows), columns=["group", "ids", "prints"])

    return windows.repartition("part").sortWithinPartitions("part").mapInPandas(by_part, "group int, ids binary, prints binary")


def _hits(found: pd.DataFrame, kind: str) -> dict[int, np.ndarray]:
    """The hashes found, by document."""
    if not len(found):
        return {}
    ids = np.concatenate([np.frombuffer(x, "i8") for x in found["ids"]])
    prints = np.concatenate([np.frombuffer(x, kind) for x in found["prints"]])
    order = np.argsort(ids, kind="stable")
    keys, first = np.unique(ids[order], return_index=True)
    return dict(zip(keys.tolist(), np.split(prints[order], first[1:])))


def without_repeats(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """`key`, `n_words`, `n_removed` and `kept`, the words left joined by spaces.

    A word goes if it lies in a run of `LEAST_WORDS` words that also occurs in a row
    with a smaller key; this is judged on the input, not on what is left.  Null and
    empty texts have no words.  A null key counts as the smallest.
    """
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts, groups = 1 + size // RANGE_BYTES, 1 + size // GROUP_BYTES
    number = F.coalesce(F.col(key), F.lit(_NO_KEY)).cast("long")
    docs = in_small_batches(df).select(number.alias("id"), F.pmod(F.xxhash64(number), F.lit(groups)).cast("int").alias("group"), F.col(text).alias("text"))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, counts = word_hashes(list(batch["text"]))
            hashes, owner, place = _windows(words[0], counts, BLOCK_WORDS)
            anchors = (place - (np.cumsum(counts) - counts)[owner]) % BLOCK_WORDS == 0
            rows = _packed(hashes, owner, anchors, batch["id"].to_numpy(), batch["group"].to_numpy(), parts, "u4")
            yield pd.DataFrame(rows, columns=[column.split()[0] for column in _WINDOWS.split(", ")])

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        packer = zstandard.ZstdCompressor(level=3)
        return texts.map(lambda x: packer.compress((x or "").encode()))

    def texts_of(rows: pd.DataFrame) -> list[str]:
        unpacker = zstandard.ZstdDecompressor()
        return [unpacker.decompress(x).decode() for x in rows["text"]]

    def extend(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        """The long windows that hold a hit."""
        hits, out = _hits(found, "u4"), []
        rows = rows[rows["id"].isin(hits.keys())]
        words, counts = word_hashes(texts_of(rows))
        short, owner, place = _windows(words[0], counts, BLOCK_WORDS)
        ids = rows["id"].to_numpy()
        hit = np.zeros(len(words[0]) + LEAST_WORDS, dtype=np.int64)
        bounds = np.searchsorted(owner, np.arange(len(ids) + 1))
        for k, key_ in enumerate(ids):
            here = slice(bounds[k], bounds[k + 1])
            hit[place[here]] = np.isin(short[here].astype("u4"), hits[key_])
        long, owner, place = _windows(words[0], counts, LEAST_WORDS)
        sums = np.concatenate([[0], np.cumsum(hit)])
        live = sums[place + LEAST_WORDS - BLOCK_WORDS + 1] > sums[place]
        out = _packed(long[live], owner[live], np.ones(live.sum(), bool), ids, rows["group"].to_numpy(), parts, "u8")
        return pd.DataFrame(out, columns=[column.split()[0] for column in _WINDOWS.split(", ")])

    def cut(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        hits, out = _hits(found, "u8"), []
        for key_, text_ in zip(rows["id"], texts_of(rows)):
            words = re.findall(WORD_PATTERN, text_)
            gone = np.zeros(len(words) + 1, dtype=np.int64)
            if key_ in hits:
                hashes, counts = word_hashes([text_])
                starts = np.flatnonzero(np.isin(sequence_hashes(hashes[0], LEAST_WORDS), hits[key_]))
                np.add.at(gone, starts, 1)
                np.add.at(gone, starts + LEAST_WORDS, -1)
            left = [word for word, covered in zip(words, np.cumsum(gone)) if not covered]
            out.append((key_, len(words), len(words) - len(left), " ".join(left)))
        return pd.DataFrame(out, columns=["id", "n_words", "n_removed", "kept"])

    anchored = stored(_met(docs.mapInPandas(blocks, _WINDOWS), "u4", earlier=False), "anchor-hits")
    grouped = docs.withColumn("text", packed("text")).groupBy("group")
    long = grouped.cogroup(anchored.groupBy("group")).applyInPandas(extend, _WINDOWS)
    repeats = stored(_met(long, "u8", earlier=True), "repeats")
    done = grouped.cogroup(repeats.groupBy("group")).applyInPandas(cut, "id long, n_words long, n_removed long, kept string")
    return done.select(F.nullif("id", F.lit(_NO_KEY)).cast(df.schema[key].dataType).alias(key), "n_words", "n_removed", "kept")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and a digest of the words kept, per document."""
    found = without_repeats(table(spark, data_dir, "documents"), "doc_id")
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
