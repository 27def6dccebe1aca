"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A trigram's vector is the
product of its letters' vectors, each rolled by the letter's place, so order
counts.  A text is the sum of its trigram vectors, a language the sum of its
texts' vectors, and a text gets the language whose vector has the largest cosine
with its own.  All letters of whole texts count, in lower case; everything else
only separates words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.common import in_small_batches, table

DIMENSIONS = 1024
UNDETERMINED = "und"
#: Characters handled at once; longer texts are summed up piece by piece.
SLICE_CHARS = 500_000
#: Texts and distinct trigrams that share one matrix of counts.
SLICE_TEXTS = 256
SLICE_TRIGRAMS = 1 << 12


@lru_cache(maxsize=None)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


@lru_cache(maxsize=20_000)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng([7, code]).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def _slices(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Groups of (text number, piece) of bounded size; pieces of one text overlap by two characters."""
    owners, pieces, held = [], [], 0
    for number, text in enumerate(texts):
        text = (text or "").lower()
        for start in range(0, max(1, len(text) - 2), SLICE_CHARS):
            piece = text[start : start + SLICE_CHARS + 2]
            if held + len(piece) > SLICE_CHARS and held or len(pieces) == SLICE_TEXTS:
                yield owners, pieces
                owners, pieces, held = [], [], 0
            owners.append(number)
            pieces.append(piece)
            held += len(piece)
    if owners:
        yield owners, pieces


def _trigrams(pieces: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Counts by piece and trigram with the trigrams' vectors, for some trigrams at a time.

    Trigrams are centred on a letter; neighbours that are no letters share one
    vector of ones, which marks the edge of a word.
    """
    codes = np.frombuffer("".join(f"  {piece}" for piece in pieces).encode("utf-32-le", "surrogatepass") + b" \0\0\0", dtype="<u4")
    owner = np.repeat(np.arange(len(pieces)), [len(piece) + 2 for piece in pieces])
    codes = np.where(_is_letter()[codes], codes, 0)
    seen = np.zeros(0x110000, dtype=bool)
    seen[codes] = True
    seen[0] = True
    letters = np.flatnonzero(seen)
    place = np.zeros(0x110000, dtype=np.int64)
    place[letters] = np.arange(len(letters))
    digits = place[codes]
    middle = np.flatnonzero(digits[1:-1]) + 1
    base = len(letters)
    grams = (digits[middle - 1] * base + digits[middle]) * base + digits[middle + 1]
    distinct, column = np.unique(grams, return_inverse=True)
    vectors = np.stack([np.ones(DIMENSIONS, np.int8)] + [_letter_vector(int(c)) for c in letters[1:]])
    first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    for start in range(0, len(distinct), SLICE_TRIGRAMS):
        some = distinct[start : start + SLICE_TRIGRAMS]
        here = (column >= start) & (column < start + len(some))
        cells = owner[middle[here]] * len(some) + column[here] - start
        counts = np.bincount(cells, minlength=len(pieces) * len(some)).reshape(len(pieces), len(some))
        bound = first[some // base**2] * second[some // base % base] * vectors[some % base]
        yield counts.astype(np.float32), bound.astype(np.float32)


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """One bundled vector per text; zero for texts without letters."""
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for owners, pieces in _slices(texts):
        for counts, bound in _trigrams(pieces):
            np.add.at(out, owners, counts @ bound)
    return out


@dataclass(frozen=True)
class LanguageProfiles:
    """Learned languages and their unit vectors, one row each."""

    languages: tuple[str, ...]
    vectors: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        found = text_vectors(texts)
        length = np.linalg.norm(found, axis=1)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        cosines = (found @ self.vectors.T) / np.maximum(length, 1e-9)[:, None]
        best = cosines.argmax(axis=1)
        names = [self.languages[k] if n > 0 else UNDETERMINED for k, n in zip(best, length)]
        return names, np.where(length > 0, cosines.max(axis=1), 0).clip(0, 1).astype(float)


def fit_profiles(df: DataFrame, text: str = "text", language: str = "lang") -> LanguageProfiles:
    """Learn one profile per language from all rows with a text and a language.

    Each partition bundles its own rows and Spark adds the partial sums, so only
    one vector per language reaches the driver.  Long texts weigh more than short
    ones.  Without labelled rows there are no languages, and every text is
    undetermined.
    """

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, group in batch.groupby("language"):
                total = sums.setdefault(name, np.zeros(DIMENSIONS))
                for _, pieces in _slices(list(group["text"])):
                    for counts, bound in _trigrams(pieces):
                        total += counts.sum(axis=0) @ bound
        for name, total in sums.items():
            yield pd.DataFrame({"language": name, "place": np.arange(DIMENSIONS), "value": total})

    labelled = in_small_batches(df).select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    rows = (
        labelled.mapInPandas(bundle, "language string, place int, value double")
        .groupBy("language", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("language")
        .agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("vector"))
        .orderBy("language")
        .collect()
    )
    vectors = np.array([[x.value for x in row.vector] for row in rows], dtype=np.float32).reshape(len(rows), DIMENSIONS)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
    return LanguageProfiles(tuple(row.language for row in rows), vectors)


def identify_language(df: DataFrame, profiles: LanguageProfiles, text: str = "text") -> DataFrame:
    """Add `lang_pred` and `score`, the cosine with that language's profile.

    Null, empty and letterless texts are `und` with score 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = profiles.predict(list(texts))
        return pd.DataFrame({"lang_pred": names, "score": scores})

    # a filter on the result would otherwise be pushed below it, with a second prediction
    found = in_small_batches(df).withColumn("_found", predict.asNondeterministic()(F.col(text)))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")


def held_out(key: str = "doc_id"):
    """True for the quarter of the keys that profiles never learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out().alias("held_out"))
    profiles = fit_profiles(docs.where(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), profiles).drop("text")
