"""Orderings within a key that may hold a large share of all rows.

A window over such a key would sort all its rows in one task.  Both operators
here cut the key into slices that the caller's slice expression keeps small
(minutes of time, ranges of a value), order rows inside a slice only, and carry
one summary row per slice from each slice to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def running_sum(
    rows: DataFrame, keys: Sequence[str], part: Column, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add ``name``, the sum of ``value`` over the key's rows up to and including this one.

    Rows are ordered by ``part`` and then by ``order``, so ``part`` must rise with
    the order wanted.  NULL keys form a group; rows equal in the whole order are
    summed one after the other.
    """
    keys = list(keys)
    sliced = rows.withColumn("_slice", part)
    slices = sliced.groupBy(*keys, "_slice").agg(F.sum(value).alias("_own"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        *[F.col(k).alias(f"_{k}") for k in keys],
        F.col("_slice").alias("_of"),
        F.coalesce(F.sum("_own").over(earlier), F.lit(0)).alias("_before"),
    )
    same = F.col("_slice").eqNullSafe(F.col("_of"))
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    within = Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    total = F.col("_before") + F.sum(value).over(within)
    return sliced.join(slices, same).withColumn(name, total).select(*rows.columns, name)


def neighbours(
    rows: DataFrame, key: str, part: Column, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """(key, before, after) for every two rows of a key that follow each other.

    ``before`` and ``after`` are structs of ``order`` and ``columns``.  ``order``
    must tell the rows of a key apart, and ``part`` must rise with it.
    """
    row = F.struct(*order, *columns)
    sliced = rows.select(key, part.alias("_slice"), row.alias("after"))
    in_slice = Window.partitionBy(key, "_slice").orderBy("after")
    inner = sliced.withColumn("before", F.lag("after").over(in_slice))
    ends = sliced.groupBy(key, "_slice").agg(F.min("after").alias("after"), F.max("after").alias("_last"))
    across = Window.partitionBy(key).orderBy("_slice")
    borders = ends.withColumn("before", F.lag("_last").over(across))
    pairs = inner.select(key, "before", "after").union(borders.select(key, "before", "after"))
    return pairs.filter(F.col("before").isNotNull())
