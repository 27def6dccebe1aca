"""Byte-level BPE encoding and decoding of whole texts as a tree reduction.

Token sequences form a monoid: two neighbouring texts' tokens join into the
tokens of the joined text.  Long texts are halved until a part is small enough to
encode at once, and neighbours are joined by encoding a window around their
border again.  The window grows until both its ends are places where the split
pattern always cuts, whatever stands around them; no token outside can change
then.  Decoding concatenates bytes up the same tree.

Ids are kept as little-endian unsigned 32-bit integers in a binary column, the
form in which training loaders map them into memory.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.common import in_small_batches, table

#: How the vocabulary's texts are split before merging; merges never cross a cut.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Cuts that hold in any surroundings: white space begins, or a run of letters or of digits ends.
SURE_CUT = regex.compile(r"(?<=\S)(?=\s)|(?<=\p{L})(?=[^\p{L}])|(?<=\p{N})(?=[^\p{N}])")
LEAF_CHARS = 1 << 16
LEAF_TOKENS = 1 << 16


class ByteBpe:
    """Encodes and decodes with the ranks of a `.tiktoken` vocabulary file."""

    def __init__(self, rank_file: bytes, leaf_chars: int = LEAF_CHARS):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._leaf_chars = leaf_chars

    def _leaf(self, text: str) -> np.ndarray:
        return np.asarray(self._encoding.encode_to_numpy(text, disallowed_special=()), dtype="<u4")

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self._leaf_chars:
            return self._leaf(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def _join(self, text: str, border: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens of `text`, whose parts before and after `border` are encoded already."""
        start, end, reach = 0, len(text), 32
        while reach < len(text):
            before = [m.start() for m in SURE_CUT.finditer(text, max(0, border - reach), border) if m.start() < border]
            after = SURE_CUT.search(text, border + 1, min(len(text), border + reach))
            if before and after:
                start, end = before[-1], after.start()
                break
            reach *= 2
        kept_left = len(left) - len(self._leaf(text[start:border]))
        window = self._leaf(text[start:end])
        return np.concatenate([left[:kept_left], window, right[len(self._leaf(text[border:end])) :]])

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= LEAF_TOKENS:
            return self._encoding.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def _bpe(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def default_rank_file() -> str:
    """The English byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(df: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text; null and empty texts have none.

    The vocabulary file is read here and sent to the executors once; its size is
    that of the vocabulary, not of the data.
    """
    ranks = df.sparkSession.sparkContext.broadcast(_read(rank_file))

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        bpe = _bpe(ranks.value)
        return pd.Series([bpe.encode(t or "").tobytes() for t in texts], dtype=object)

    return in_small_batches(df).withColumn(ids, encode(F.col(text)))


def decode_ids(df: DataFrame, rank_file: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the UTF-8 bytes that the ids stand for; null ids give no bytes."""
    ranks = df.sparkSession.sparkContext.broadcast(_read(rank_file))

    @F.pandas_udf("binary")
    def decode(column: pd.Series) -> pd.Series:
        bpe = _bpe(ranks.value)
        return pd.Series([bpe.decode(np.frombuffer(x or b"", dtype="<u4")) for x in column], dtype=object)

    return in_small_batches(df).withColumn(decoded, decode(F.col(ids)))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes per document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    rank_file = default_rank_file()
    encoded = encode_texts(docs, rank_file).drop("text")
    return decode_ids(encoded, rank_file).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
