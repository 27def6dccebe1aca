"""Near-duplicate vectors by cosine, within equal labels.

Unit vectors whose cosine is at least `c` lie within a squared distance of
`2 - 2c`.  A random rotation spreads distances evenly over the dimensions, which are
then split into blocks; in one block at least, two such vectors are within that
block's share of the distance (pigeonhole).  Each block's first dimensions form a
grid whose cells are wider than the distance looked for, so a vector only meets those
of a few cells.  All that meet are compared exactly, and a pair that meets in several
blocks counts in the first one whose share it keeps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.common import stored, table
from spendcast.llm.components import connected_components

BLOCKS = 4
GRID_DIMENSIONS = 3
#: Width of a grid cell in units of the distance looked for; two at least.
CELL_WIDTH = 3.0
#: Vectors of one cell that a task holds; fuller cells are compared in parts.
PART_VECTORS = 2048
_CELL = ["label", "size", "block", "cell"]


@lru_cache(maxsize=8)
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of that many dimensions."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def blocks_of(size: int) -> list[slice]:
    bounds = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)
    return [slice(a, b) for a, b in zip(bounds, bounds[1:])]


def _share(size: int, cosine: float) -> float:
    """Squared distance that one block's share comes to, with room for rounding."""
    return (2 - 2 * cosine) / min(BLOCKS, size) + 1e-9


def _rotated(vectors: list) -> Iterator[tuple[int, np.ndarray]]:
    """(row, rotated unit vector) of every vector that has a direction."""
    for row, vector in enumerate(vectors):
        if vector is not None and len(vector):
            vector = np.asarray(vector, dtype=float)
            largest = np.abs(vector).max()
            if np.isfinite(largest) and largest > 0:
                vector = vector / largest
                yield row, vector / np.sqrt(vector @ vector) @ rotation(len(vector))


def _cells(vector: np.ndarray, cosine: float) -> Iterator[tuple[int, int, bool]]:
    """(block, cell, own) for each cell that lies within reach of the vector."""
    reach = _share(len(vector), cosine) ** 0.5
    for number, block in enumerate(blocks_of(len(vector))):
        place = vector[block][:GRID_DIMENSIONS] / (reach * CELL_WIDTH)
        own = tuple(np.floor(place).astype(int))
        ends = np.floor(np.stack([place - 1 / CELL_WIDTH, place + 1 / CELL_WIDTH])).astype(int)
        for cell in product(*[sorted({a, b}) for a, b in ends.T]):
            yield number, sum((int(c) + (1 << 19)) << (20 * k) for k, c in enumerate(cell)), cell == own


def _compare(cosine: float):
    """Compares the vectors of each cell's part with all that reach the cell."""

    def links(ids: np.ndarray, held: np.ndarray, block: int, seekers: np.ndarray, found: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(vector, partner, links): links counted here, and partners enough to connect all linked."""
        share, parts = _share(held.shape[1], cosine), blocks_of(held.shape[1])
        near = found @ held.T >= cosine
        root = np.arange(len(ids))
        for row in np.flatnonzero(near.any(axis=1)):
            partners = np.flatnonzero(near[row] & (ids != seekers[row]))
            apart = (held[partners] - found[row]) ** 2
            early = np.zeros(len(partners), dtype=bool)
            for part in parts[:block]:
                early |= apart[:, part].sum(axis=1) <= share
            partners = partners[~early & (apart[:, parts[block]].sum(axis=1) <= share)]
            if len(partners):
                roots, first = np.unique(root[partners], return_index=True)
                root[np.isin(root, roots)] = roots[0]
                for place, partner in enumerate(partners[first]):
                    yield seekers[row], ids[partner], 0 if place else len(partners)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, ids, held = None, np.zeros(0), np.zeros((0, 0))
        for batch in batches:
            out = []
            for key, rows in batch.groupby([*_CELL, "part"], sort=False):
                vectors = np.stack([np.frombuffer(v) for v in rows["vector"]])
                numbers, own = rows["id"].to_numpy(), (rows["seeks"] == 0).to_numpy()
                if key != group:
                    group, ids, held = key, numbers[:0], vectors[:0]
                ids, held = np.concatenate([ids, numbers[own]]), np.concatenate([held, vectors[own]])
                if not own.all() and len(ids):
                    out += links(ids, held, key[2], numbers[~own], vectors[~own])
            yield pd.DataFrame(out, columns=["id", "partner", "links"], dtype="int64")

    return compare


def similar_vectors(df: DataFrame, key: str, vector: str, label: str, cosine: float = 0.98) -> DataFrame:
    """`key`, `n_links`, `component_id` and `kept` for every row of `df`.

    Two vectors of equal label and length link when their cosine, in double
    precision, is at least `cosine`.  `component_id` is the smallest key reachable
    over links; the vector of that key is kept.  Null labels, and vectors that are
    null, empty, zero or hold nulls or infinities, link with nothing.  Keys must be
    unique.
    """

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, labels = batch["id"].to_numpy(), batch["label"].to_numpy()
            rows = [
                (ids[row], labels[row], len(unit), block, cell, own, unit.tobytes())
                for row, unit in _rotated(list(batch["vector"]))
                for block, cell, own in _cells(unit, cosine)
            ]
            yield pd.DataFrame(rows, columns=["id", *_CELL, "own", "vector"]).astype({"id": "int64", "own": bool})

    kind = df.schema[label].dataType.simpleString()
    usable = df.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector")).dropna()
    usable = usable.where(~F.exists("vector", lambda x: x.isNull() | F.isnan(x)))
    cells = stored(usable.mapInPandas(place, f"id long, label {kind}, size int, block int, cell long, own boolean, vector binary"), "vector-cells")

    # cells that only one vector reaches have nothing to compare
    held = cells.groupBy(_CELL).agg(F.count_if("own").alias("held"), F.count(F.lit(1)).alias("reach")).where("held > 0 and reach > 1")
    parts = held.select(*_CELL, F.ceil(F.col("held") / PART_VECTORS).cast("int").alias("parts"))
    met = cells.join(parts, _CELL)
    own = met.where("own").select("id", *_CELL, F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), F.lit(0).alias("seeks"), "vector")
    seek = met.select("id", *_CELL, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(1).alias("seeks"), "vector")
    group = [*_CELL, "part"]
    ready = own.union(seek).repartition(*group).sortWithinPartitions(*group, "seeks")
    found = stored(ready.mapInPandas(_compare(cosine), "id long, partner long, links long"), "vector-links")

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("partner").alias("b")))
    rows = df.select(F.col(key).alias("id")).join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    component = F.coalesce("component", "id")
    return rows.select(F.col("id").alias(key), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups among all rows of the `embeddings` table."""
    return similar_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label")
