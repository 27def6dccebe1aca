"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node reachable, for all linked nodes.

    `links` has two long columns, `a` and `b`; order, repeats, self-links and
    nulls do not matter.  Each round every node merges into the neighbour that
    comes first in that round's random order, so long chains shrink as fast as
    stars.  Neighbours are only ever reduced to a minimum, which combines before
    the shuffle, so a node with very many links is no burden.
    """
    rest = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    owners, turn = None, 0
    while owners is None or not rest.isEmpty():
        turn += 1
        place = lambda name: F.struct(F.xxhash64(F.lit(turn), name).alias("place"), F.col(name).alias("node"))
        both = rest.select("a", "b").union(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(place("b")).alias("other"))
        merged = stored(first.select(F.col("a").alias("node"), F.least(place("a"), F.col("other"))["node"].alias("owner")), "merged")
        if owners is None:
            owners = merged
        else:
            step = merged.select(F.col("node").alias("owner"), F.col("owner").alias("next"))
            owners = owners.join(step, "owner", "left").select("node", F.coalesce("next", "owner").alias("owner"))
        ends = [merged.select(F.col("node").alias(name), F.col("owner").alias(f"{name}_owner")) for name in ("a", "b")]
        moved = rest.join(ends[0], "a").join(ends[1], "b").select(F.col("a_owner").alias("a"), F.col("b_owner").alias("b"))
        rest = stored(moved.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    owners = stored(owners, "owners")
    smallest = owners.groupBy("owner").agg(F.min("node").alias("component"))
    return owners.join(smallest, "owner").select("node", "component")
