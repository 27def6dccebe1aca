"""The best documents for each of many queries, by words they share.

Every query word has an impact list: the documents that hold it, highest impact first.
The lists of a query are read side by side, and each new document is looked up in all
of them at once, which gives its full score and its positions there.  Positions seen
that way count as read (Best Position Algorithm): what is still unseen in a list lies
behind its first gap, so the impacts at these gaps bound the score of every document
not met yet.  Reading ends once that bound is strictly below the score of the last
document wanted, so equal scores are all compared.

Documents are dealt over tasks, each with impact lists of its own documents, and no
list of a frequent word is ever gathered in one place.  Weights come from counts over
all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.llm.common import in_small_batches, stored, table
from spendcast.llm.terms import text_terms

#: Share of a document's length in its impacts, in hundredths.
LENGTH_SHARE = 75
#: Entries of the impact lists that a task holds at once.
SEGMENT_ENTRIES = 1 << 20
#: Positions read from each list before the first bound; every further step reads twice as many.
FIRST_POSITIONS = 32
#: Characters of queries that are searched for in one pass over the documents.
QUERY_CHARS = 1 << 24


def _counted(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with terms: their number, and which query terms it holds how often."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                found: Counter = Counter()
                for terms in text_terms(text):
                    found.update(map(numbers.get, terms))
                if found:
                    length = found.total()
                    found.pop(None, None)
                    rows.append((key, length, np.fromiter(found.keys(), np.int32), np.fromiter(found.values(), np.int32)))
            yield pd.DataFrame(rows, columns=["id", "length", "terms", "times"])

    return docs.mapInPandas(count, "id long, length long, terms array<int>, times array<int>")


class ImpactLists:
    """The impact lists of some documents, for reading in order and for direct access."""

    def __init__(self, ids: np.ndarray, size: np.ndarray, terms: np.ndarray, times: np.ndarray, factors: np.ndarray, weights: np.ndarray) -> None:
        """`ids`, `size` (number of terms held) and `factors` by document; `terms` and `times` by document and term."""
        self.ids = ids
        doc = np.repeat(np.arange(len(ids)), size)
        times = times.astype(np.int64)
        impact = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * factors[doc]))
        order = np.lexsort((doc, terms))
        doc, terms, impact = doc[order], terms[order].astype(np.int64), impact[order]
        self.entries, self.impact = terms * len(ids) + doc, impact
        self.start = np.searchsorted(terms, np.arange(len(weights) + 1))
        ranked = np.lexsort((doc, -impact, terms))
        self.ranked_doc, self.ranked_impact = doc[ranked], np.append(impact[ranked], 0)
        self.position = np.empty(len(ranked), dtype=np.int64)
        self.position[ranked] = np.arange(len(ranked)) - self.start[terms]

    def best(self, terms: np.ndarray, times: np.ndarray, wanted: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The `wanted` best of the documents here and those given, as scores and ids, best first."""
        start, length = self.start[terms], self.start[terms + 1] - self.start[terms]
        seen = np.zeros(length.sum() + len(terms), dtype=bool)  # each list ends in a position that stays unseen
        offset = np.cumsum(length + 1) - length - 1
        met = np.zeros(len(self.ids), dtype=bool)
        gap, depth, step = np.zeros(len(terms), dtype=np.int64), 0, FIRST_POSITIONS
        while True:
            bound = (times * np.where(gap < length, self.ranked_impact[start + gap], 0)).sum()
            if bound == 0 or (len(scores) == wanted and bound < scores[-1]):
                return scores, ids
            places = np.arange(depth, depth + step)
            docs = np.unique(self.ranked_doc[(start[:, None] + places)[places < length[:, None]]])
            docs = docs[~met[docs]]
            met[docs] = True
            depth, step = depth + step, step * 2
            if not len(docs):
                continue
            entries = (terms[:, None] * len(self.ids) + docs).ravel()
            at = np.searchsorted(self.entries, entries)
            held = np.append(self.entries, -1)[at] == entries
            row = np.repeat(np.arange(len(terms)), len(docs))[held]
            seen[offset[row] + self.position[at[held]]] = True
            full = np.zeros((len(terms), len(docs)), dtype=np.int64)
            full.ravel()[held] = self.impact[at[held]]
            full = times @ full
            scores, ids = np.append(scores, full[full > 0]), np.append(ids, self.ids[docs[full > 0]])
            order = np.lexsort((ids, -scores))[:wanted]
            scores, ids = scores[order], ids[order]
            unseen = np.flatnonzero(~seen)
            gap = unseen[np.searchsorted(unseen, offset + gap)] - offset


def _ranked(counted: DataFrame, queries: list[tuple[int, np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, terms: int, wanted: int) -> DataFrame:
    """Each task's best documents of every query."""
    shared = counted.sparkSession.sparkContext.broadcast((queries, weights))

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, weights = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)

        def search(held: list[pd.DataFrame]) -> None:
            rows = pd.concat(held)
            factors = 100 - LENGTH_SHARE + LENGTH_SHARE * rows["length"].to_numpy() * documents // terms
            lists = ImpactLists(rows["id"].to_numpy(), rows["terms"].map(len).to_numpy(), np.concatenate(rows["terms"].to_list()),
                                np.concatenate(rows["times"].to_list()), factors, weights)
            for number, (_, asked, times) in enumerate(queries):
                best[number] = lists.best(asked, times, wanted, *best[number])

        held, entries = [], 0
        for batch in batches:
            held.append(batch)
            entries += batch["terms"].map(len).sum()
            if entries >= SEGMENT_ENTRIES:
                search(held)
                held, entries = [], 0
        if entries:
            search(held)
        for (item, _, _), (scores, ids) in zip(queries, best):
            yield pd.DataFrame({"item": item, "id": ids, "score": scores})

    return counted.mapInPandas(rank, "item long, id long, score long")


def best_documents(df: DataFrame, key: str, queries: DataFrame, query_key: str, text: str = "text", query_text: str = "text", wanted: int = 10) -> DataFrame:
    """`item_id`, `rank`, `doc_id` and `score` of the `wanted` best documents for each query.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only
    A-Z count as a-z.  A term weighs more the fewer documents hold it, and counts for
    less in documents with many terms; all of that is whole-number arithmetic, so
    scores are the same everywhere.  Equal scores rank by key.  Documents that share no
    term of any weight with a query are not listed, so it can have fewer than `wanted`
    or none.  Null and empty texts hold no terms, and rows without a key are left out.
    Repeated keys of documents are documents of their own; the texts of a repeated
    query key make one query, equal ones once.  Queries are taken in parts of bounded
    size, each searched for in one pass.
    """
    asked = queries.where(F.col(query_key).isNotNull()).groupBy(F.col(query_key).cast("long").alias("id")).agg(
        F.array_join(F.sort_array(F.collect_set(query_text)), " ").alias("text"))
    parts = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS
    docs = in_small_batches(df).where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    found = None
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).orderBy("id").collect()
        texts = [(row.id, Counter(term for terms in text_terms(row.text) for term in terms)) for row in rows]
        numbers = {term: number for number, term in enumerate(sorted({term for _, terms in texts for term in terms}))}
        counted = stored(_counted(docs, numbers), "term-counts")
        total = counted.agg(F.count(F.lit(1)).alias("documents"), F.sum("length").alias("terms")).first()
        weights = np.zeros(len(numbers), dtype=np.int64)
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[row.term] = math.floor(1000 * math.log((2 * total.documents + 2) / (2 * row["count"] + 1)))
        known = [(item, np.array([numbers[t] for t in terms], dtype=np.int64), np.array(list(terms.values()), dtype=np.int64)) for item, terms in texts if terms]
        ranked = _ranked(counted, known, weights, total.documents, total.terms or 0, wanted)
        found = ranked if found is None else found.union(ranked)
    best = Window.partitionBy("item").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted).select(
        F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return best_documents(table(spark, data_dir, "documents"), "doc_id", table(spark, data_dir, "benchmark"), "item_id")
