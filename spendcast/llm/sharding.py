"""Reproducible shuffling of a corpus into shards of equal row counts.

Rows get a global number in key order, and a keyed Feistel permutation of
`0..rows-1` turns the number into a shuffled position.  Position `p` lies in
shard `p mod shards` at slot `p div shards`, so both are computable for any row,
and `FeistelPermutation.invert` names the row behind any shard and slot, with no
lookup table.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.llm.common import stored, table

ROUNDS = 6
#: monotonically_increasing_id holds the partition above this many bits.
PARTITION_SHIFT = 33


class FeistelPermutation:
    """A keyed bijection of 0..size-1 on numpy arrays.

    The network permutes the smallest square power of two that holds `size`;
    values that land outside are sent through again (cycle walking) until they
    land inside, about four times at most on average.
    """

    def __init__(self, size: int, seed: int):
        self.size = size
        self.half = np.uint64(max(1, ((max(size, 2) - 1).bit_length() + 1) // 2))
        self.mask = np.uint64((1 << int(self.half)) - 1)
        digest = hashlib.sha512(f"feistel {seed}".encode()).digest()
        self.keys = np.frombuffer(digest, dtype="<u8")[:ROUNDS]

    def _mix(self, value: np.ndarray, key: np.uint64) -> np.ndarray:
        mixed = (value + key) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return (mixed >> np.uint64(32)) & self.mask

    def _forward(self, value: np.ndarray) -> np.ndarray:
        left, right = value >> self.half, value & self.mask
        for key in self.keys:
            left, right = right, left ^ self._mix(right, key)
        return (left << self.half) | right

    def _backward(self, value: np.ndarray) -> np.ndarray:
        left, right = value >> self.half, value & self.mask
        for key in self.keys[::-1]:
            left, right = right ^ self._mix(left, key), left
        return (left << self.half) | right

    def _walk(self, step, values: np.ndarray) -> np.ndarray:
        out = step(np.asarray(values).astype(np.uint64))
        outside = out >= self.size
        while outside.any():
            out[outside] = step(out[outside])
            outside = out >= self.size
        return out.astype(np.int64)

    def apply(self, values: np.ndarray) -> np.ndarray:
        return self._walk(self._forward, values)

    def invert(self, values: np.ndarray) -> np.ndarray:
        return self._walk(self._backward, values)


def with_row_numbers(df: DataFrame, order: list[str], number: str = "row_number") -> tuple[DataFrame, int]:
    """Number all rows from 0 in the given order; also returns their count.

    Rows are range-partitioned and sorted, written once, and numbered by their
    place in the partition plus the rows of earlier partitions.  Only one count
    per partition is ever gathered.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ranged.withColumn("_place", F.monotonically_increasing_id()), "row-numbers")
    partition = F.shiftright("_place", PARTITION_SHIFT)
    counts = placed.groupBy(partition.alias("_partition")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = F.sum("_rows").over(Window.orderBy("_partition")) - F.col("_rows")
    offsets = counts.withColumn("_offset", earlier)
    total = placed.count()
    numbered = (
        placed.withColumn("_partition", partition)
        .join(F.broadcast(offsets.select("_partition", "_offset")), "_partition")
        .withColumn(number, F.col("_offset") + F.col("_place").bitwiseAND((1 << PARTITION_SHIFT) - 1))
    )
    return numbered.drop("_partition", "_place", "_offset"), total


def shuffle_into_shards(df: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add `shard` and `slot`; shard sizes differ by one row at most.

    The result depends only on the rows, their order columns, `shards` and
    `seed`, never on the files' layout.  Rows equal in all order columns are
    interchangeable.  Nulls sort first; an empty table stays empty.
    """
    numbered, total = with_row_numbers(df, order)

    @F.pandas_udf("long")
    def position(numbers: pd.Series) -> pd.Series:
        return pd.Series(FeistelPermutation(total, seed).apply(numbers.to_numpy()))

    placed = numbered.withColumn("_position", position("row_number"))
    return (
        placed.withColumn("shard", F.pmod("_position", F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("_position") / shards).cast("long"))
        .drop("_position")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """All documents in shards of equal row counts.

    `size` is the text's UTF-8 bytes plus one; a null text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    placed = shuffle_into_shards(rows, ["doc_id", "size", "text_crc32", "text_hash"], shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
