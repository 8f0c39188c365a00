"""The original and the corrected daily KPIs side by side.

Both marts are bounded by the calendar (one row per day), so the full outer
join that lines them up is small whatever the data volume; the expensive work
is the two marts themselves, each a pre-aggregated plan of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.plans import as_written, kpis
from supportlens.sources.tables import Sources

# Mart column and the short name used in the comparison, in output order.
COMPARED_METRICS = (
    ("chat_count", "chat_count"),
    ("chats_outside_business_hours_count", "outside"),
    ("chats_inside_business_hours_count", "inside"),
    ("chat_reachability", "reachability"),
    ("chat_avg_handling_time_seconds", "handling"),
    ("chat_avg_rating", "rating"),
)


def compare_marts(original: DataFrame, corrected: DataFrame) -> DataFrame:
    """One row per day of either mart; NULL where a mart has no row for the day."""
    left = original.select(
        "date_day", *[F.col(c).alias(f"{short}_as_written") for c, short in COMPARED_METRICS]
    )
    right = corrected.select(
        "date_day", *[F.col(c).alias(f"{short}_intended") for c, short in COMPARED_METRICS]
    )
    joined = left.join(right, "date_day", "full_outer")
    pairs = [(f"{short}_as_written", f"{short}_intended") for _, short in COMPARED_METRICS]
    differs = F.lit(False)
    for a, b in pairs:
        differs = differs | ~F.col(a).eqNullSafe(F.col(b)) | F.col(a).isNull() | F.col(b).isNull()
    return joined.select("date_day", *[c for pair in pairs for c in pair], differs.alias("differs"))


def kpi_variant_comparison(sources: Sources) -> DataFrame:
    return compare_marts(as_written.daily_kpis_as_written(sources), kpis.daily_kpis(sources))
