"""Clustering vectors around centroids with exact integer arithmetic.

Every round gives each vector to its nearest centroid and moves each centroid to the
mean of its vectors.  Few vectors change hands after the first rounds, so most
distances need not be computed (Shallot search): a vector remembers its centroid, the
second nearest one, an upper bound of its distance to the first and a lower bound of
its distance to all others, and both bounds follow the centroids' moves.  Only where
they cross is a vector searched for again.  The search starts from the closer of the
two remembered centroids and walks through that one's neighbours by distance; it ends
where the triangle inequality rules all others out, a ball that shrinks with every
closer centroid found.

Bounds are rounded outwards and only decide what is computed.  Distances that decide
a cluster, and the sums behind new centroids, are whole numbers, so the result depends
neither on the partitions nor on the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.common import Scratch, table

#: Components below this keep squared distances of up to 128 dimensions within 64 bits.
LARGEST_COMPONENT = 1 << 27
#: Relative room that bounds leave for rounding.
ROOM = 1e-12
_STATE = "id long, point array<int>, cluster int, second int, upper double, lower double, was int"


@dataclass
class Clustering:
    """`rows` holds `id`, `cluster` and squared `distance` of every vector."""

    rows: DataFrame
    centroids: np.ndarray


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point to the centroid beside it."""
    apart = points - centroids
    return np.einsum("ij,ij->i", apart, apart)


@dataclass
class Neighbours:
    """Centroids with each one's others by distance, as far as rounding lets us tell."""

    centroids: np.ndarray

    def __post_init__(self) -> None:
        count = len(self.centroids)
        apart = np.array([_distances(self.centroids, c) for c in self.centroids], dtype=float).reshape(count, count) ** 0.5
        np.fill_diagonal(apart, -1.0)
        self.order = np.argsort(apart, axis=1, kind="stable")[:, 1:]
        self.gaps = np.take_along_axis(apart, self.order, axis=1) * (1 - ROOM)
        self.half_gap = self.gaps[:, 0] / 2 if count > 1 else np.full(count, np.inf)

    def search(self, points: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
        """Nearest and second nearest centroid of each point with their squared distances.

        `first` and `second` are two different centroids to start from.  Of equally
        near centroids the one with the smaller number counts as nearer.
        """
        near, far = _distances(points, self.centroids[first]), _distances(points, self.centroids[second])
        swap = (far < near) | ((far == near) & (second < first))
        first, second = np.where(swap, second, first), np.where(swap, first, second)
        near, far = np.where(swap, far, near), np.where(swap, near, far)
        origin, known, reach = first.copy(), second.copy(), np.sqrt(near) * (1 + ROOM)
        rows = np.arange(len(points))
        for step in range(self.order.shape[1]):
            rows = rows[self.gaps[origin[rows], step] <= (reach[rows] + np.sqrt(far[rows])) * (1 + ROOM)]
            if not len(rows):
                break
            new = self.order[origin[rows], step]
            at, new = rows[new != known[rows]], new[new != known[rows]]
            distance = _distances(points[at], self.centroids[new])
            wins = (distance < near[at]) | ((distance == near[at]) & (new < first[at]))
            closer = at[wins]
            second[closer], far[closer] = first[closer], near[closer]
            first[closer], near[closer] = new[wins], distance[wins]
            between = ~wins & (distance < far[at])
            second[at[between]], far[at[between]] = new[between], distance[between]
        return first, second, near, far


def _columns(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, ...]:
    """The points of a batch of state rows, and copies of its other columns."""
    points = batch.column("point").flatten().to_numpy().astype(np.int64).reshape(-1, size)
    return points, *(batch.column(name).to_numpy().copy() for name in ("cluster", "second", "upper", "lower"))


def _assigned(state: DataFrame, centroids: np.ndarray, moves: np.ndarray) -> DataFrame:
    """State rows with their nearest of `centroids`, which lie `moves` away from the last ones."""
    index = Neighbours(centroids)
    # a centroid's vectors are nearer to all others by at most the largest move among these
    others = np.array([np.delete(moves, c).max(initial=0.0) for c in range(len(moves))])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, cluster, second, upper, lower = _columns(batch, centroids.shape[1])
            was = cluster.copy()
            known = cluster >= 0
            cluster[~known], second[~known] = 0, min(1, len(centroids) - 1)
            upper = np.where(known, (upper + moves[cluster]) * (1 + ROOM), np.inf)
            lower = np.where(known, (lower - others[cluster]) - ROOM * np.abs(lower), 0.0)
            for tighten in (True, False):
                rows = np.flatnonzero(upper >= np.maximum(lower, index.half_gap[cluster]))
                if tighten:
                    upper[rows] = np.sqrt(_distances(points[rows], centroids[cluster[rows]])) * (1 + ROOM)
            if len(centroids) > 1 and len(rows):
                first, other, near, far = index.search(points[rows], cluster[rows], second[rows])
                cluster[rows], second[rows] = first, other
                upper[rows], lower[rows] = np.sqrt(near) * (1 + ROOM), np.sqrt(far) * (1 - ROOM)
            found = [pa.array(column) for column in (cluster, second, upper, lower, was)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("point"), *found], names=["id", "point", "cluster", "second", "upper", "lower", "was"])

    return state.mapInArrow(assign, _STATE)


def _changed_sums(state: DataFrame, clusters: int, size: int) -> np.ndarray:
    """What the vectors that changed hands add to each cluster's count and component sums.

    Every task adds up its own vectors first, so one row per task, cluster and
    component is shuffled, and one per cluster and component reaches the driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((clusters, size + 1), dtype=np.int64)
        for batch in batches:
            points = batch.column("point").flatten().to_numpy().astype(np.int64).reshape(-1, size)
            counted = np.column_stack([np.ones(len(points), dtype=np.int64), points])
            was, now = batch.column("was").to_numpy(), batch.column("cluster").to_numpy()
            np.add.at(sums, now, counted)
            np.subtract.at(sums, was[was >= 0], counted[was >= 0])
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], names=["place", "amount"])

    moved = state.where("cluster <> was").select("point", "was", "cluster")
    totals = moved.mapInArrow(add, "place long, amount long").groupBy("place").agg(F.sum("amount").alias("amount"))
    out = np.zeros((clusters, size + 1), dtype=np.int64)
    for row in totals.collect():
        out.ravel()[row.place] = row.amount
    return out


def cluster_vectors(df: DataFrame, key: str, vector: str, size: int, clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3) -> Clustering:
    """Cluster the vectors of `df` that have exactly `size` components, all of them finite.

    Components count as whole multiples of 1 / `scale`, rounded down.  The first
    centroids are the vectors whose key and `seed` have the smallest SHA-256 digests;
    with fewer vectors than `clusters` there are fewer clusters, without any the result
    is empty.  Of equally near centroids the one with the smaller number wins, and a
    centroid without vectors stays where it is.  Repeated rows are vectors of their
    own; one without a key is clustered, but starts no cluster unless there are too
    few others.  Components of 2^27 / `scale` or more end the job with an error, as
    their squares would not fit.
    """
    scratch = Scratch(df.sparkSession)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    too_large = F.exists("point", lambda x: F.abs(x) >= LARGEST_COMPONENT)
    points = df.where((F.size(vector) == size) & finite).select(F.col(key).cast("long").alias("id"), whole.alias("point"))
    checked = F.when(too_large, F.raise_error(F.lit("a vector has components too large to square exactly"))).otherwise(F.col("point"))
    new = [F.lit(value).cast(kind).alias(name) for name, value, kind in (("cluster", -1, "int"), ("second", -1, "int"), ("upper", 0, "double"), ("lower", 0, "double"), ("was", -1, "int"))]
    state = scratch.store(points.select("id", checked.cast("array<int>").alias("point"), *new), "vectors")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = state.orderBy(digest.asc_nulls_last(), "point").select("point").limit(clusters).collect()
    centroids = np.array([row.point for row in first], dtype=np.int64).reshape(len(first), size)
    if not len(centroids):
        return Clustering(state.select("id", "cluster", F.lit(0).cast("long").alias("distance")), centroids)

    sums, moves = np.zeros((len(centroids), size + 1), dtype=np.int64), np.zeros(len(centroids))
    for turn in range(rounds + 1):
        before, state = state, scratch.store(_assigned(state, centroids, moves), "clusters")
        scratch.remove(before)
        if turn == rounds:
            break
        sums += _changed_sums(state, len(centroids), size)
        moved = np.where(sums[:, :1] > 0, sums[:, 1:] // np.maximum(sums[:, :1], 1), centroids)
        moves, centroids = np.sqrt(_distances(moved, centroids)) * (1 + ROOM), moved
        if not moves.any():  # every further round would repeat this one
            break

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, cluster, *_ = _columns(batch, size)
            distance = pa.array(_distances(points, centroids[cluster]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("cluster"), distance], names=["id", "cluster", "distance"])

    rows = scratch.store(state.mapInArrow(measure, "id long, cluster int, distance long"), "distances")
    scratch.remove(state)
    return Clustering(rows, centroids)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the `embeddings` with 64 components, with each cluster's spread and centroid digest."""
    found = cluster_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding", size=64)
    digests = [(number, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for number, c in enumerate(found.centroids)]
    spread = {row.cluster: row.total for row in found.rows.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(number, spread.get(number, 0), sum(spread.values()), digest) for number, digest in digests]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.rows.withColumnRenamed("id", "vec_id").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
