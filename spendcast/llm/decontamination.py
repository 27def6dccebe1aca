"""Finding benchmark items that leaked into training documents.

The items form a small inverted index with BM25 weights; every passage of every
document is a query against it.  All items above a threshold are wanted, not the
best few, so each item's weights are divided by the lowest score that a passage
holding enough of the item can have, and 1 is the threshold for all.  Bounds spare
most work, as in block-max WAND: a passage skips every block of items in which the largest
weights of its terms sum to less than 1, and only items of the blocks left are
scored.  What is retrieved is verified on the words themselves.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.common import in_small_batches, table
from spendcast.llm.words import sequence_hashes, shingle_set, word_hashes

SHINGLE_WORDS = 5
#: Shares of an item's question shingles and answer words that a leak holds.
QUESTION_OVERLAP = 0.8
ANSWER_OVERLAP = 0.5
#: Items of fewer words only leak as a whole: all their words in one unbroken run.
SHORT_WORDS = 8
#: A word or two are said everywhere, so items of fewer words than this leak nowhere.
LEAST_WORDS = 3
BLOCK_ITEMS = 8
#: Items of one index; a table of its terms and blocks fits into memory with ease.
INDEX_ITEMS = 512
#: Characters of items that are searched for in one pass over the documents.
INDEX_CHARS = 1 << 24
K1, B = 1.2, 0.75
_MARKS = string.punctuation.encode()


def split_item(text: str) -> tuple[str, str]:
    """Question and answer: the answer is the last line, or else the last sentence, if there are several."""
    text = text.strip()
    for border in (r"\n+", r"(?<=[.!?])\s+"):
        parts = re.split(border, text)
        if len(parts) > 1:
            return text[: len(text) - len(parts[-1])], parts[-1]
    return text, ""


def _hashes(texts: list[str]) -> list[np.ndarray]:
    hashes, counts = word_hashes(texts, marks=_MARKS)
    return np.split(hashes[0], np.cumsum(counts)[:-1])


def _spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def most_lost(weights: np.ndarray, shingles: int) -> float:
    """The largest sum of words' weights that a text can lose with `shingles` shingles.

    Losing `n` neighbouring words breaks `n` shingles at either end of the text and
    `n + SHINGLE_WORDS - 1` elsewhere.
    """
    extra = SHINGLE_WORDS - 1
    kept = np.full(shingles + extra + 1, -np.inf)  # by shingles lost so far, when the last word is kept
    lost = kept.copy()  # and when it is lost
    kept[0] = lost[0] = 0
    for weight in weights:
        first = np.concatenate([np.full(extra + 1, -np.inf), kept[: -extra - 1]])
        after = np.concatenate([[-np.inf], lost[:-1]])
        kept, lost = np.maximum(kept, lost), weight + np.maximum(first, after)
    return max(0.0, kept[: shingles + 1].max(), lost.max())  # a run at the end breaks fewer


@dataclass
class ItemIndex:
    """Inverted index of items of similar length, with weights by term and by term and block.

    Of each item it takes the words, the question's shingles and their length, the
    answer's distinct words and the answer's length.
    """

    ids: list[int]
    words: list[np.ndarray]
    questions: list[np.ndarray]
    runs: list[int]
    answers: list[np.ndarray]
    told: list[int]
    rarity: dict[int, float]
    span: int = field(init=False)
    terms: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.span = max(len(w) for w in self.words) * 5 // 4 + 1
        counts = [np.unique(w, return_counts=True) for w in self.words]
        found = np.concatenate([terms for terms, _ in counts])
        self.terms, place = np.unique(found, return_inverse=True)
        owner = np.repeat(np.arange(len(counts)), [len(terms) for terms, _ in counts])
        often = np.concatenate([times for _, times in counts])
        lengths = np.array([len(w) for w in self.words])
        rarity = np.array([self.rarity[term] for term in self.terms.tolist()])
        weight = rarity[place] * often * (K1 + 1) / (often + K1 * (1 - B + B * lengths[owner] / lengths.mean()))
        for item, (question, answer) in enumerate(zip(self.questions, self.answers)):
            mine = slice(*np.searchsorted(owner, [item, item + 1]))
            words, terms = self.words[item], found[mine]
            each = (weight[mine] / often[mine])[np.searchsorted(terms, words)]
            asked = words[: len(words) - self.told[item]]
            missing = int(len(question) * (1 - QUESTION_OVERLAP) + 1e-9)
            repeats = len(question) < len(asked) - SHINGLE_WORDS + 1
            gone = np.sort(each)[len(each) - missing * SHINGLE_WORDS :].sum() if repeats or not missing else most_lost(each[: len(asked)], missing)
            gone += np.sort(weight[mine][np.isin(terms, answer)])[::-1][: int(len(answer) * (1 - ANSWER_OVERLAP) + 1e-9)].sum()
            weight[mine] /= max(weight[mine].sum() - gone, weight[mine].min()) * (1 - 1e-6)
        order = np.lexsort((owner, place))
        self.item, self.weight, place = owner[order], weight[order], place[order]
        self.start = np.searchsorted(place, np.arange(len(self.terms) + 1))
        self.largest = np.zeros((len(self.terms), -(-len(self.ids) // BLOCK_ITEMS)), dtype=np.float32)
        np.maximum.at(self.largest, (place, self.item // BLOCK_ITEMS), self.weight)

    def passages(self, words: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(text number, terms, words) of the passages that may reach the threshold.

        Texts are cut into stretches of one span, and two neighbours make a passage,
        so anything as long as an item, and a quarter more, lies in one of them.
        Each stretch sums the largest weights of its distinct terms by block.
        """
        place = np.searchsorted(self.terms, words).clip(max=len(self.terms) - 1)
        known = np.flatnonzero(self.terms[place] == words)
        number = np.maximum(1, -(-counts // self.span))
        starts, first = np.cumsum(counts) - counts, np.cumsum(number) - number
        owner = np.repeat(np.arange(len(counts)), counts)[known]
        stretch = first[owner] + (known - starts[owner]) // self.span
        distinct = np.unique(stretch * len(self.terms) + place[known])
        stretch, term = distinct // len(self.terms), distinct % len(self.terms)
        filled, begin = np.unique(stretch, return_index=True)
        sums = np.zeros((number.sum() + 1, self.largest.shape[1]), dtype=np.float32)
        if len(filled):
            sums[filled] = np.add.reduceat(self.largest[term], begin)
        bounds = np.searchsorted(stretch, np.arange(number.sum() + 2))
        owner = np.repeat(np.arange(len(counts)), number)
        within = np.arange(len(owner)) - first[owner]
        pairs = np.where(within + 1 < number[owner], 2, 1)
        live = (pairs == 2) | (within == 0)
        for k in np.flatnonzero(live & (sums[:-1] + sums[1:] * (pairs == 2)[:, None] >= 1 - 1e-4).any(axis=1)):
            start = starts[owner[k]] + within[k] * self.span
            end = min(start + 2 * self.span, starts[owner[k]] + counts[owner[k]])
            yield owner[k], np.unique(term[bounds[k] : bounds[k + pairs[k]]]), words[start:end]

    def retrieve(self, terms: np.ndarray) -> np.ndarray:
        """All items whose score for these distinct terms reaches the threshold."""
        live = self.largest[terms].sum(axis=0) >= 1 - 1e-4
        if not live.any():
            return terms[:0]
        entries = _spread(self.start[terms], self.start[terms + 1])
        entries = entries[live[self.item[entries] // BLOCK_ITEMS]]
        return np.flatnonzero(np.bincount(self.item[entries], self.weight[entries]) >= 1)

    def leaks(self, words: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, float, float]]:
        """(text number, item id, question overlap, answer overlap) of verified leaks."""
        for text, terms, passage in self.passages(words, counts):
            for item in self.retrieve(terms):
                question, answer = self.questions[item], self.answers[item]
                asked = np.isin(question, sequence_hashes(passage, self.runs[item])).mean()
                told = np.isin(answer, passage).mean() if len(answer) else 1.0
                if asked >= QUESTION_OVERLAP and told >= ANSWER_OVERLAP:
                    yield text, self.ids[item], float(asked), float(told)


def build_indexes(items: list[tuple[int, str]]) -> list[ItemIndex]:
    """One index for the items of each doubling of length, so that passages fit the items."""
    texts = [(key, *split_item(text.lower())) for key, text in items]
    by_length: dict[int, list] = {}
    rarity: dict[int, float] = {}
    if texts:
        asked, told = _hashes([t[1] for t in texts]), _hashes([t[2] for t in texts])
        terms, spread = np.unique(np.concatenate([np.unique(np.concatenate(both)) for both in zip(asked, told)]), return_counts=True)
        rarity = dict(zip(terms.tolist(), np.log1p((len(texts) - spread + 0.5) / (spread + 0.5))))
        for (key, _, _), question, answer in zip(texts, asked, told):
            words = np.concatenate([question, answer])
            if len(question) < SHINGLE_WORDS or len(words) < SHORT_WORDS:  # too short to stand alone
                question, answer = words, words[:0]
            run = len(words) if len(words) < SHORT_WORDS else SHINGLE_WORDS
            if len(words) >= LEAST_WORDS:
                by_length.setdefault(len(words).bit_length(), []).append((key, words, shingle_set(question, run), run, np.unique(answer), len(answer)))
    groups = [group[start : start + INDEX_ITEMS] for _, group in sorted(by_length.items()) for start in range(0, len(group), INDEX_ITEMS)]
    return [ItemIndex(*map(list, zip(*group)), rarity) for group in groups]


def leaked_items(df: DataFrame, key: str, items: DataFrame, item_key: str, text: str = "text", item_text: str = "text") -> DataFrame:
    """`key`, `item_id`, `question_overlap` and `answer_overlap`: one row per leak.

    A document leaks an item if one of its passages holds four fifths of the
    question's five-word shingles and half of the answer's words; case and
    punctuation do not matter.  Of items of three to seven words it holds all words in
    one unbroken run; shorter ones, and null and empty texts, leak nothing.  Items are indexed in parts of bounded
    size, each of which is sent to the executors in turn.
    """
    items = items.select(F.col(item_key).alias("id"), F.col(item_text).alias("text")).dropna()
    parts = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // INDEX_CHARS
    schema = f"{key} {df.schema[key].dataType.simpleString()}, item_id long, question_overlap double, answer_overlap double"
    docs = in_small_batches(df).select(F.col(key).alias("id"), F.lower(text).alias("text"))
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).orderBy("id", "text").collect()
        indexes = df.sparkSession.sparkContext.broadcast(build_indexes([tuple(row) for row in rows]))

        def search(batches: Iterator[pd.DataFrame], indexes=indexes) -> Iterator[pd.DataFrame]:
            for batch in batches:
                words, counts = word_hashes(list(batch["text"]), marks=_MARKS)
                leaks: dict[tuple[int, int], tuple[float, float]] = {}
                for index in indexes.value:
                    for number, item, asked, told in index.leaks(words[0], counts):
                        leaks[number, item] = max((asked, told), leaks.get((number, item), (0.0, 0.0)))
                ids = batch["id"].to_numpy()
                out = [(ids[number], item, *overlaps) for (number, item), overlaps in leaks.items()]
                if out:
                    yield pd.DataFrame(out, columns=[key, "item_id", "question_overlap", "answer_overlap"])

        leaks = docs.mapInPandas(search, schema)
        found = leaks if found is None else found.union(leaks)
    return found


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the shares found."""
    return leaked_items(table(spark, data_dir, "documents"), "doc_id", table(spark, data_dir, "benchmark"), "item_id")
