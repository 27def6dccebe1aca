"""Ordered scans (running sums, running maxima and previous values) that survive hot keys.

A plain `Window.partitionBy(key).orderBy(...)` sends every row of a key to one
task, and adaptive execution does not split windows.  One customer or product
can hold a large share of all lines, so a scan here has two parts:

1. rows are cut into contiguous buckets of the order (for example ranges of
   the order time), and the window runs per (key, bucket);
2. each bucket's totals and last row are aggregated, map-side first, and
   carried into the key's later buckets.

Joining the two gives exact running sums and exact previous values, while the
largest window partition is one key's bucket instead of the whole key.  Only
buckets that follow another one of their key take part in the join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.sources.storage import checkpointed

BUCKET = "_scan_bucket"


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    order_key: Column | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add inclusive running sums and previous-row values per key.

    `bucket` must be non-decreasing along `order` within a key (a coarser
    version of the ordering).  `sums` maps output names to summed expressions;
    `previous` maps output names to expressions whose value on the key's
    previous row (null on the first row) is wanted, and `maxima` those to
    expressions whose largest value so far is.  Rows with a null key stay
    and get nulls.  `order_key`, one sortable column equivalent to `order`,
    lets the bucket totals use hash aggregation.

    `df` is read once for the rows and once for the totals.
    """
    sums, previous, maxima = dict(sums or {}), dict(previous or {}), dict(maxima or {})
    has_key = F.lit(True)
    for key in keys:
        has_key = has_key & F.col(key).isNotNull()
    last_key = order_key
    if last_key is None:
        last_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)

    in_bucket = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = df.withColumn(BUCKET, bucket).select(
        "*",
        *[F.sum(expr).over(so_far).alias(f"_run_{name}") for name, expr in sums.items()],
        *[F.max(expr).over(so_far).alias(f"_max_{name}") for name, expr in maxima.items()],
        *[F.lag(expr).over(in_bucket).alias(f"_lag_{name}") for name, expr in previous.items()],
        F.row_number().over(in_bucket).alias("_place"),
    )

    totals = df.where(has_key).withColumn(BUCKET, bucket).groupBy(*keys, BUCKET).agg(
        F.count("*").alias("_rows"),
        *[F.sum(expr).alias(f"_total_{name}") for name, expr in sums.items()],
        *[F.max(expr).alias(f"_top_{name}") for name, expr in maxima.items()],
        *[F.max_by(expr, last_key).alias(f"_last_{name}") for name, expr in previous.items()],
    )
    buckets = Window.partitionBy(*keys).orderBy(BUCKET)
    earlier = buckets.rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        *keys,
        BUCKET,
        F.lag("_rows").over(buckets).alias("_follows"),
        *[F.sum(f"_total_{name}").over(earlier).alias(f"_before_{name}") for name in sums],
        *[F.max(f"_top_{name}").over(earlier).alias(f"_above_{name}") for name in maxima],
        *[F.lag(f"_last_{name}").over(buckets).alias(f"_prev_{name}") for name in previous],
    ).where(F.col("_follows").isNotNull())

    types = dict(within.dtypes)
    out = [F.col(c) for c in df.columns]
    for name in sums:
        running = F.col(f"_run_{name}") + F.coalesce(F.col(f"_before_{name}"), F.lit(0))
        out.append(F.when(has_key, running).cast(types[f"_run_{name}"]).alias(name))
    out += [F.when(has_key, F.greatest(f"_max_{name}", f"_above_{name}")).alias(name) for name in maxima]
    for name in previous:
        value = F.when(F.col("_place") == 1, F.col(f"_prev_{name}")).otherwise(F.col(f"_lag_{name}"))
        out.append(F.when(has_key, value).cast(types[f"_lag_{name}"]).alias(name))
    return within.join(carried, [*keys, BUCKET], "left").select(*out)


@dataclass(frozen=True)
class Scan:
    """Running sums and previous values wanted along one key, as in `ordered_scan`."""

    key: str
    sums: Mapping[str, Column]
    previous: Mapping[str, Column] = field(default_factory=dict)


def ordered_scans(df: DataFrame, order: Sequence[str], bucket: str, scans: Sequence[Scan], order_key: Column) -> DataFrame:
    """What `ordered_scan` adds for each of several keys, with one shuffle of the rows for all.

    `bucket` names a column that is non-decreasing along `order` over all rows,
    whatever their keys.  All rows of a bucket meet in one task, which sorts them
    by one key after the other.  The outcome of a key's earlier buckets comes as
    one more row for each of its buckets, without values in `order`, and so is
    first there.  `df` is read once for the rows and once for each key's totals,
    which are stored one key after the other, so that their shuffles never lie on
    disk together with that of the rows.
    """
    rows, kinds = df, {}
    for number, scan in enumerate(scans):
        totals = df.where(F.col(scan.key).isNotNull()).groupBy(scan.key, bucket).agg(
            *[F.sum(expr).alias(name) for name, expr in scan.sums.items()],
            *[F.max_by(expr, order_key).alias(name) for name, expr in scan.previous.items()],
        )
        kinds.update(totals.dtypes)
        buckets = Window.partitionBy(scan.key).orderBy(bucket)
        earlier = buckets.rowsBetween(Window.unboundedPreceding, -1)
        before = F.struct(
            *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).cast(kinds[name]).alias(name) for name in scan.sums],
            *[F.lag(name).over(buckets).alias(name) for name in scan.previous],
        )
        carried = totals.select(scan.key, bucket, F.row_number().over(buckets).alias("_place"), before.alias(f"_before_{number}"))
        rows = rows.unionByName(checkpointed(carried.where("_place > 1").drop("_place")), allowMissingColumns=True)

    rows = rows.repartitionByRange(bucket)
    for number, scan in enumerate(scans):
        in_bucket = Window.partitionBy(scan.key, bucket).orderBy(*order)
        so_far = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        is_row, has_key = F.col(f"_before_{number}").isNull(), F.col(scan.key).isNotNull()
        rows = rows.select(
            "*",
            F.first(f"_before_{number}").over(so_far).alias("_earlier"),
            *[F.sum(F.when(is_row, expr)).over(so_far).alias(name) for name, expr in scan.sums.items()],
            *[
                F.lag(F.when(is_row, expr).otherwise(F.col(f"_before_{number}.{name}"))).over(in_bucket).alias(name)
                for name, expr in scan.previous.items()
            ],
        )
        totals = {name: F.col(name) + F.coalesce(f"_earlier.{name}", F.lit(0).cast(kinds[name])) for name in scan.sums}
        values = totals | {name: F.col(name) for name in scan.previous}
        rows = rows.where(is_row).withColumns({name: F.when(has_key, value).cast(kinds[name]) for name, value in values.items()})
        rows = rows.drop(f"_before_{number}", "_earlier")
    return rows
