"""Exact nearest-rank percentiles per group, without collecting a group.

Values are first counted per ``(group, value)`` -- a partial aggregation
that shrinks every group to its distinct values before any shuffle -- and
only that histogram is ordered inside each group to find the smallest value
whose cumulative count reaches the rank.  A group with a billion rows but ten
thousand distinct values sorts ten thousand rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def nearest_rank_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, float],
    count_name: str = "value_count",
) -> DataFrame:
    """Per group of ``keys``: the count of non-NULL ``value``s and, for each
    ``name -> p``, the smallest value ``s`` with at least ``p`` of the group's
    values at most ``s`` (rank ``ceil(p * N)``)."""
    keys = list(keys)
    histogram = (
        rows.filter(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    in_group = Window.partitionBy(*keys)
    running = in_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = histogram.withColumns(
        {"_cum": F.sum("_n").over(running), "_total": F.sum("_n").over(in_group)}
    )
    # The rank is computed in decimal arithmetic: 0.9 * 70 is 63 exactly, not 63.000...01.
    def rank(p: float):
        return F.ceil(F.col("_total").cast("decimal(20,0)") * F.lit(str(p)).cast("decimal(12,8)"))

    picks = [
        F.min(F.when(F.col("_cum") >= rank(p), F.col(value))).alias(name)
        for name, p in percentiles.items()
    ]
    return cumulative.groupBy(*keys).agg(F.sum("_n").alias(count_name), *picks)
