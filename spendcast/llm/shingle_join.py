"""Near-duplicate texts by Jaccard similarity of their word shingles.

The join never compares all pairs.  A text's shingles are dealt into blocks by
their hashes, and a block's value is the XOR of the 64-bit hashes in it.  A shingle
that only one of two texts has changes one block.  Texts of similar size that reach
the similarity differ in at most `d` shingles.  With `d + 1` blocks at least one
block is then equal in both (pigeonhole), so equal blocks name all pairs that can
link.  Texts without common shingles have no equal blocks, however many texts there
are.  Sets of a size band and the next share one number of blocks.

Where a lower similarity is wanted, such blocks would hold too few shingles to tell
texts apart.  There, coarser blocks find most links, and the rarest shingles of each
text the rest: two texts that are alike share one of these at least.

Equal blocks only tie texts into candidate groups.  Every group is then verified
exactly, in parts of bounded size, and reports just enough links to hold its
connected texts together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.llm.common import Scratch, in_small_batches, stored, table
from spendcast.llm.components import connected_components
from spendcast.llm.words import mixed, shingle_set, word_hashes

#: A block of this many shingles or fewer says little about a text on its own.
SPARSE = 1
#: With more blocks than this, sparse ones are rare enough among texts of that size to stand alone.
PAIRED_BLOCKS = 1 << 12
#: Below the certain similarity, texts meet in this many blocks of up to so many shingles.
LIKELY_BLOCKS, LIKELY_SHINGLES = 96, 18
#: Such a block counts only with this many shingles or more.
LIKELY_LEAST = 3
#: Shingles that the two parts of a group compared in one task hold, about.
PART_SHINGLES = 1 << 21
#: Bits of the sketches that sort out most pairs of a group before their sets are compared.
GROUP_SKETCH_BITS = 1 << 12

#: Cells in which shingles are counted to tell frequent ones from rare ones, and the parts they are added up in.
COUNT_CELLS, COUNT_PARTS = 1 << 20, 64
#: Bits of the sketches that sort out most pairs of texts that share a rare shingle.
PAIR_SKETCH_BITS = 1 << 10
#: Texts with the same rare shingle are compared as a group if there are more than this.
PAIRED_TEXTS = 256


def size_band(size: int, percent: int) -> tuple[int, int, int]:
    """The band of a set size: its number and the first sizes of the two bands after it."""
    number, first = 0, 1
    while True:
        after = first * 100 // percent + 1
        if size < after:
            return number, after, after * 100 // percent + 1
        number, first = number + 1, after


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share one at least if their similarity reaches `percent`.

    Each set gets the keys of its own band together with the next, and of the
    band before together with its own.  A sparse block alone would tie unrelated
    texts.  If only one block is equal, all others differ in exactly one shingle,
    so their parities are all flipped: its key holds these parities, up to a flip
    of all.  If several sparse blocks and no other are equal, a pair of them is a key.
    """
    band, after, second = size_band(len(shingles), percent)
    keys = []
    for number, beyond in ((band, second), (band - 1, after)):
        blocks = 2 * (beyond - 1) * (100 - percent) // (100 + percent) + 1
        if number < 0 or blocks < 2:
            continue
        block = (shingles >> np.uint64(32)) % np.uint64(blocks)
        bits = np.zeros(blocks, dtype=np.uint64)
        np.bitwise_xor.at(bits, block.astype(np.int64), shingles)
        counts = np.bincount(block.astype(np.int64), minlength=blocks)
        single = mixed(bits ^ mixed(np.arange(blocks, dtype=np.uint64) + np.uint64(number << 40)))
        if blocks > PAIRED_BLOCKS:
            keys.append(single)
            continue
        sparse = np.flatnonzero(counts <= SPARSE)
        keys.append(np.delete(single, sparse))
        for one in sparse:
            parity = np.delete(counts & 1, one)
            digest = hashlib.blake2b(np.packbits(parity ^ parity[0]).tobytes(), digest_size=8).digest()
            keys.append(mixed(single[one : one + 1] ^ np.frombuffer(digest, dtype="<u8")))
        if len(sparse) > 1:
            left, right = np.array(list(combinations(single[sparse], 2)), dtype=np.uint64).T
            keys.append(mixed(left * np.uint64(3) + right))
    return np.concatenate(keys) if keys else shingles[:0]


def likely_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets very likely share one if their similarity reaches `percent`.

    The blocks hold more shingles than the pigeonhole rule allows, so they tell
    texts apart also where `percent` is low.  Small sets are dealt into blocks
    several times over, and large ones use some of their blocks only, so every set
    has the same number of chances.
    """
    band, after, second = size_band(len(shingles), percent)
    keys = [shingles[:0]]
    for number, beyond in ((band, second), (band - 1, after)):
        if number < 0 or not len(shingles):
            continue
        blocks = beyond // LIKELY_SHINGLES + 2
        turns = np.arange(-(-LIKELY_BLOCKS // blocks), dtype=np.uint64)[:, None]
        dealt = mixed(shingles ^ mixed(turns + np.uint64(1)))
        block = (dealt >> np.uint64(32)) % np.uint64(blocks) + turns * np.uint64(blocks)
        used = block < LIKELY_BLOCKS
        dealt, block = dealt[used], block[used].astype(np.int64)
        bits = np.zeros(LIKELY_BLOCKS, dtype=np.uint64)
        np.bitwise_xor.at(bits, block, dealt)
        names = np.arange(LIKELY_BLOCKS, dtype=np.uint64) + np.uint64((number << 40) + (1 << 32))
        keys.append(mixed(bits ^ mixed(names))[np.bincount(block, minlength=LIKELY_BLOCKS) >= LIKELY_LEAST])
    return np.concatenate(keys)


def _shingle_sets(texts: pd.Series, words: int) -> Iterator[np.ndarray]:
    hashes, counts = word_hashes(list(texts), lower=True)
    for end, count in zip(np.cumsum(counts), counts):
        yield shingle_set(hashes[0][end - count : end], words)


def _sketched(docs: DataFrame, words: int, percent: int, certain: int) -> DataFrame:
    """Per text its set size, a digest of its set, block keys, and texts known to share a key.

    Of the texts of one batch that share a key, the first alone keeps it and the
    others point to that text, so a very frequent key leaves a batch once.
    """

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = list(_shingle_sets(batch["text"], words))
            keys = [block_keys(s, max(percent, certain)) for s in sets]
            if percent < certain:
                keys = [np.concatenate([k, likely_keys(s, percent)]) for k, s in zip(keys, sets)]
            ids = batch["id"].to_numpy()
            owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            _, first, place = np.unique(np.concatenate([*keys, np.zeros(0, np.uint64)]), return_index=True, return_inverse=True)
            holder = owner[first][place]
            bounds = np.cumsum([0] + [len(k) for k in keys])
            spans = [slice(a, b) for a, b in zip(bounds, bounds[1:])]
            yield pd.DataFrame(
                {
                    "id": ids,
                    "size": [len(s) for s in sets],
                    "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    "keys": [k[holder[span] == i].view(np.int64) for i, (k, span) in enumerate(zip(keys, spans))],
                    "tied": [ids[np.unique(holder[span][holder[span] != i])] for i, span in enumerate(spans)],
                }
            )

    return docs.mapInPandas(sketch, "id long, size long, digest binary, keys array<long>, tied array<long>")


def _first_holders(sketched: DataFrame) -> DataFrame:
    """`id`, `holder` and `about`: the first text with a key of text `id`, if that is another one.

    Keys take up as much room as the texts, so they go to the shuffle straight from
    the sketches.  The rest of a sketch, `about`, travels with one more key that no
    other text has.
    """
    keys = F.posexplode(F.concat("keys", F.array(F.xxhash64("id")))).alias("at", "key")
    sketches = sketched.select("id", F.struct("size", "digest", "tied").alias("about"), F.size("keys").alias("last"), keys)
    by_key = Window.partitionBy("key").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = sketches.select("id", "key", F.when(F.col("at") == F.col("last"), F.col("about")).alias("about"))
    return held.select("id", F.first("id").over(by_key).alias("holder"), "about").where("holder <> id or about is not null")


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(32)).astype(np.int64) % COUNT_CELLS


def _frequency(docs: DataFrame, words: int) -> np.ndarray:
    """For each cell, the binary digits of the number of its shingles in all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNT_CELLS, dtype=np.int64)
        for batch in batches:
            counts += np.bincount(_cells(np.concatenate([*_shingle_sets(batch["text"], words), np.zeros(0, np.uint64)])), minlength=COUNT_CELLS)
        yield pd.DataFrame({"part": range(COUNT_PARTS), "counts": [part.tobytes() for part in np.split(counts, COUNT_PARTS)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"]):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, dtype=np.int64)
        digits = [np.frexp(total.astype(float))[1].astype(np.uint8).tobytes() for total in totals.values()]
        yield pd.DataFrame({"part": list(totals), "digits": digits})

    counted = docs.select("text").mapInPandas(count, "part int, counts binary").repartition("part")
    found = {r.part: r.digits for r in counted.mapInPandas(add, "part int, digits binary").collect()}
    return np.frombuffer(b"".join(found[part] for part in sorted(found)) or bytes(COUNT_CELLS), dtype=np.uint8)


def rare_shingles(shingles: np.ndarray, frequency: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set: two sets share one of theirs at least if their similarity reaches `percent`.

    Alike sets have at least `percent` in a hundred of either one in common.  So each
    has one of the common shingles among the rest and one more, and the rarest common
    one is among them in both.
    """
    count = len(shingles) - -(-percent * len(shingles) // 100) + 1
    return shingles[np.lexsort((shingles, frequency[_cells(shingles)]))[:count]] if len(shingles) else shingles


def _groups_by_rare_shingles(docs: DataFrame, firsts: DataFrame, words: int, percent: int, scratch: Scratch) -> DataFrame:
    """`id`, `size` and `group` of texts that may link although nothing has connected them yet.

    `firsts` holds `id`, `size` and `component`, one text for each different set.
    """
    frequency = docs.sparkSession.sparkContext.broadcast(_frequency(docs, words))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = list(_shingle_sets(batch["text"], words))
            odd = [np.bincount((s % np.uint64(PAIR_SKETCH_BITS)).astype(np.int64), minlength=PAIR_SKETCH_BITS) & 1 for s in sets]
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "keys": [rare_shingles(s, frequency.value, percent).view(np.int64) for s in sets],
                    "sketch": [np.packbits(o).view(np.int64) for o in odd],
                }
            )

    chosen = scratch.store(docs.mapInPandas(choose, "id long, keys array<long>, sketch array<long>").join(firsts, "id"), "rare")
    by_key = Window.partitionBy("key")
    keyed = chosen.select("id", "size", "component", F.explode("keys").alias("key")).select(
        "*", (F.min("component").over(by_key) < F.max("component").over(by_key)).alias("open"), F.count(F.lit(1)).over(by_key).alias("texts")
    )
    met = scratch.store(keyed.where("open").drop("open"), "met")

    few = met.where(F.col("texts") <= PAIRED_TEXTS)
    sides = [few.select("key", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "size", "component")]) for side in "ab"]
    alike = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    pairs = sides[0].join(sides[1], "key").where((F.col("component_a") < F.col("component_b")) & alike).drop("key", "component_a", "component_b").distinct()
    for side in "ab":
        pairs = pairs.join(chosen.select(F.col("id").alias(f"id_{side}"), F.col("sketch").alias(f"sketch_{side}")), f"id_{side}")
    differing = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, bits: total + bits)
    near = scratch.store(pairs.where(differing * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent)), "near")

    named = F.xxhash64("id_a").alias("group")
    ends = [near.select(F.col(f"id_{side}").alias("id"), F.col(f"size_{side}").alias("size"), named) for side in "ab"]
    many = met.where(F.col("texts") > PAIRED_TEXTS).select("id", "size", F.col("key").alias("group"))
    return ends[0].union(ends[1]).union(many).distinct()


def _links_within(firsts: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Exact links inside the groups of `firsts` (`id`, `size`, `group`), large ones compared in parts."""
    totals = firsts.groupBy("group").agg(F.count(F.lit(1)).alias("texts"), F.ceil(F.sum("size") * 2 / PART_SHINGLES).alias("parts"))
    parted = firsts.join(totals.where("texts > 1"), "group").withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")))
    pairs = parted.select("group", "id", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("with"))
    placed = pairs.select("group", "id", F.least("own", "with").alias("part"), F.greatest("own", "with").alias("other"))
    return _verified_links(placed.join(docs, "id"), words, percent)


def _verified_links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Exact links inside groups, as forests that keep linked texts connected.

    `members` holds group, part, other and text rows; all rows of one (group,
    part, other) are compared in one task.
    """

    def forest(ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
        sizes = np.array([len(s) for s in sets])
        sketch = np.stack([np.packbits(np.bincount(s % np.uint64(GROUP_SKETCH_BITS), minlength=GROUP_SKETCH_BITS) & 1) for s in sets]).view(np.uint64)
        root, links = np.arange(len(ids)), []
        for i in range(1, len(ids)):
            distance = np.bitwise_count(sketch[:i] ^ sketch[i]).sum(axis=1, dtype=np.int64)
            near = np.flatnonzero(distance * (100 + percent) <= (sizes[:i] + sizes[i]) * (100 - percent))
            for j in near[np.argsort(distance[near], kind="stable")]:
                if root[i] != root[j]:
                    shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                        root[root == root[i]] = root[j]
                        links.append((ids[i], ids[j]))
        return links

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, ids, sets = None, [], []
        for batch in batches:
            links = []
            for key, number, shingles in zip(zip(batch["group"], batch["part"], batch["other"]), batch["id"], _shingle_sets(batch["text"], words)):
                if key != group:
                    links += forest(np.array(ids), sets) if len(ids) > 1 else []
                    group, ids, sets = key, [], []
                ids.append(number)
                sets.append(shingles)
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")
        if len(ids) > 1:
            yield pd.DataFrame(forest(np.array(ids), sets), columns=["a", "b"], dtype="int64")

    order = ["group", "part", "other"]
    return members.repartition(*order).sortWithinPartitions(*order).mapInPandas(compare, "a long, b long")


def similar_texts(df: DataFrame, key: str, text: str = "text", words: int = 5, percent: int = 80, certain: int = 90) -> DataFrame:
    """`key`, `n_shingles` and `component_id` of every row of `df`.

    Two texts link when the Jaccard similarity of their sets of `words`-word
    shingles is at least `percent` / 100; A-Z count as a-z.  `component_id` is the
    smallest key reachable over links.  Texts without words (null, empty or blank)
    link with nothing; texts shorter than a shingle are one shingle.  Rows without a
    key are left out.  `df` should give its rows in the same order when a lost task
    runs again, as files and sorted partitions do.

    No link is missed.  Blocks alone find those of similarity `certain` / 100 or more,
    and nearly all down to `percent`; the texts' rarest shingles then lead to what is
    left.  `certain` should not be below 90: its blocks would hold too few shingles to
    tell texts apart.
    """
    docs = in_small_batches(df).select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null")
    scratch = Scratch(df.sparkSession)
    met = scratch.store(_first_holders(_sketched(docs, words, percent, certain)), "sketches")
    texts = met.where("about is not null").select("id", "about.*")

    # texts with equal sets are one class, named by its smallest key
    same = texts.where("digest is not null").groupBy("digest").agg(F.min("id").alias("class"))
    classes = stored(texts.select("id", "size", "digest").join(same, "digest", "left").drop("digest"), "classes")

    shared = met.where("holder <> id").select(F.col("holder").alias("a"), F.col("id").alias("b"))
    groups = connected_components(shared.union(texts.select(F.explode("tied").alias("a"), F.col("id").alias("b"))))
    scratch.remove(met)

    # one text of each class goes on, if its group holds another class
    firsts = classes.where("id = class").join(groups, F.col("id") == F.col("node")).select("id", "size", F.col("component").alias("group"))
    links = _links_within(firsts, docs, words, percent)
    if percent < certain:
        links = scratch.store(links, "links")
        joined = connected_components(links)
        apart = classes.where("id = class and size > 0").join(joined, F.col("id") == F.col("node"), "left")
        apart = apart.select("id", "size", F.coalesce("component", "id").alias("component"))
        groups = scratch.store(_groups_by_rare_shingles(docs, apart, words, percent, scratch), "groups")
        links = links.union(_links_within(groups, docs, words, percent))

    linked = connected_components(links)
    scratch.remove()
    return (
        classes.join(linked, F.col("class") == F.col("node"), "left")
        .select(F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "class", "id").alias("component_id"))
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are nine tenths alike."""
    return similar_texts(table(spark, data_dir, "documents"), "doc_id", words=3, percent=90)
