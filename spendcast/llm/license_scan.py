"""Licences that texts state, by short statements and by longer notices.

Both are templates in one small index.  A template is filed under its rarest words, as
counted over all documents, with the position of each.  A document looks up those of
its words that are in the index; every hit says where the template would start, and
only where hits agree on that start is the text compared with it.  A statement must
stand there word for word.  A notice may be changed in places, but must have its key
phrases where they belong and most of its words.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.common import in_small_batches, table
from spendcast.llm.terms import text_terms

#: Statements that name a licence on their own, and the licence's label.
STATEMENTS = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by 4 0": "cc-by",
    "cc0 1 0": "cc0",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license version 3": "lgpl-3",
    "gnu affero general public license version 3": "agpl-3",
    "mozilla public license version 2": "mpl-2",
    "bsd 2 clause license": "bsd-2",
    "bsd 3 clause license": "bsd-3",
}
#: Notices as projects paste them into files: label, text and the phrases that may not be missing.
NOTICES = [
    ("mit",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the Software), to deal in the Software without restriction",
     ["hereby granted free of charge", "deal in the software without restriction"]),
    ("isc",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies",
     ["for any purpose with or without fee is hereby granted"]),
    ("bsd",
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met",
     ["in source and binary forms", "following conditions are met"]),
    ("gpl-2",
     "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation; either version 2 of the License, or any later version",
     ["the gnu general public license", "version 2 of the license"]),
    ("gpl-3",
     "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation, either version 3 of the License, or any later version",
     ["the gnu general public license", "version 3 of the license"]),
    ("mpl-2",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     ["mozilla public license v 2"]),
    ("cc-by-nc",
     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
     ["creative commons attribution noncommercial"]),
    ("unlicense",
     "This is free and unencumbered software released into the public domain",
     ["unencumbered software", "public domain"]),
]
#: Rarest words under which a template is filed, and how many of a notice's must agree on its start.
FILED_WORDS, AGREEING_WORDS = 4, 2
#: Words by which parts of a changed notice may be out of place.
SLIP = 6
#: Share of a notice's words that a text must hold.
LEAST_SHARE = 0.75


def _words(text: str) -> list[bytes]:
    return [word for words in text_terms(text) for word in words]


@dataclass
class Template:
    label: str
    words: list[bytes]
    keys: list[tuple[int, list[bytes]]]  # key phrases and where they start in `words`
    slip: int

    def share(self, text: list[bytes], start: int) -> float:
        """Share of the template's words in `text` from about `start` on; 0 without its key phrases."""
        for at, phrase in self.keys:
            places = range(max(0, start + at - self.slip), start + at + self.slip + 1)
            if not any(text[place : place + len(phrase)] == phrase for place in places):
                return 0.0
        if not self.slip:
            return 1.0
        around = Counter(text[max(0, start - self.slip) : start + len(self.words) + self.slip])
        return (Counter(self.words) & around).total() / len(self.words)


def templates() -> list[Template]:
    """All statements, then all notices."""
    out = [Template(label, _words(phrase), [(0, _words(phrase))], 0) for phrase, label in STATEMENTS.items()]
    for label, text, phrases in NOTICES:
        words = _words(text)
        keys = [_words(phrase) for phrase in phrases]
        starts = [next(i for i in range(len(words)) if words[i : i + len(key)] == key) for key in keys]
        out.append(Template(label, words, list(zip(starts, keys)), SLIP))
    return out


@dataclass
class LicenseIndex:
    """Templates by their rarest words and these words' positions."""

    rarity: dict[bytes, float]
    templates: list[Template] = field(default_factory=templates)

    def __post_init__(self) -> None:
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for number, template in enumerate(self.templates):
            rarest = sorted(set(template.words), key=lambda w: (-self.rarity.get(w, math.inf), w))[:FILED_WORDS]
            places = [(word, at) for at, word in enumerate(template.words) if word in rarest]
            for word, at in places:
                self.postings[word].append((number, at))
            self.needed.append(AGREEING_WORDS if template.slip else len(places))
        self.reach = max(len(t.words) for t in self.templates) + 2 * SLIP

    def _found(self, text: list[bytes]) -> Iterator[tuple[int, int, float]]:
        """(template, start, share) of all templates in a list of words."""
        if self.postings.keys().isdisjoint(text):
            return
        starts: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for place, word in enumerate(text):
            for number, at in self.postings.get(word, ()):
                starts[number][place - at].add(at)
        for number, agreeing in starts.items():
            template, done = self.templates[number], -math.inf
            for start in sorted(agreeing):
                near = range(start - template.slip, start + template.slip + 1)
                if start > done and len(set().union(*(agreeing[s] for s in near if s in agreeing))) >= self.needed[number]:
                    share = template.share(text, start)
                    if share >= LEAST_SHARE:
                        yield number, start, share
                        done = start + template.slip * 2

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int]], dict[str, float]]:
        """Number of words, (statement, first word) of all statements, and each label's largest share."""
        count, tail, statements, labels = 0, [], [], {}
        for words in text_terms(text):
            both, before = tail + words, count - len(tail)
            for number, start, share in self._found(both):
                template = self.templates[number]
                labels[template.label] = max(share, labels.get(template.label, 0.0))
                if not template.slip and start + len(template.words) > len(tail):  # else found with the last piece
                    statements.append((number, before + start))
            count += len(words)
            tail = both[-self.reach :]
        return count, sorted(statements, key=lambda s: (s[1], s[0])), labels


def word_rarity(docs: DataFrame, words: set[bytes]) -> dict[bytes, float]:
    """Inverse document frequency of a bounded set of words over all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        texts = 0
        for batch in batches:
            texts += len(batch)
            for text in batch["text"]:
                held.update({word for terms in text_terms(text) for word in words.intersection(terms)})
        yield pd.DataFrame([(b"", texts), *held.items()], columns=["word", "texts"])

    counts = {bytes(r.word): r.texts for r in docs.mapInPandas(count, "word binary, texts long").groupBy("word").agg(F.sum("texts").alias("texts")).collect()}
    return {word: math.log((1 + counts.get(b"", 0)) / (1 + counts.get(word, 0))) for word in words}


def find_licenses(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """`key`, `n_words`, `statements`, `labels` and `score` of every row of `df`.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII; only
    A-Z count as a-z.  `statements` lists each place where a statement stands in full,
    with its phrase, label and first word, counted from 0.  `labels` are the distinct
    licences of statements and notices in order, and `score` is the largest share of a
    template's words found, 0 without any.  Null and empty texts have no words.  Rows
    with equal or null keys each get a row of their own.
    """
    docs = in_small_batches(df).select(F.col(key), F.col(text).alias("text"))
    index = LicenseIndex(word_rarity(docs.select("text"), {word for t in templates() for word in t.words}))
    shared = df.sparkSession.sparkContext.broadcast(index.rarity)
    phrases = list(STATEMENTS.items())

    @F.pandas_udf("n_words long, statements array<struct<phrase:string,label:string,first_word:long>>, labels array<string>, score double")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = LicenseIndex(shared.value)
        for texts in batches:
            rows = []
            for text in texts:
                count, statements, labels = index.scan(text)
                found = [{"phrase": phrases[number][0], "label": phrases[number][1], "first_word": first} for number, first in statements]
                rows.append((count, found, sorted(labels), max(labels.values(), default=0.0)))
            yield pd.DataFrame(rows, columns=["n_words", "statements", "labels", "score"])

    return docs.select(key, scan("text").alias("found")).select(key, "found.*")


#: The statements counted for each document.
COUNTED = ("under the mit license", "apache license version 2", "cc by nc")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its licences, and where it holds three of the most common statements."""
    found = find_licenses(table(spark, data_dir, "documents"), "doc_id")
    counted = F.filter("statements", lambda s: s["phrase"].isin(*COUNTED))
    starts = F.transform(counted, lambda s: s["first_word"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size(counted).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(F.transform(counted, lambda s: s["label"])).alias("base_labels"), joined(F.col("labels")).alias("labels"), "score",
    )
