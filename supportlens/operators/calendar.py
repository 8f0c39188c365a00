"""Placing aggregates on the supplied calendar.

The calendar is supplied, never generated: days missing from it stay missing.
It grows with the covered time span, not with the data, so joins against it
stay small; Spark broadcasts it by its measured size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_calendar(
    spine: DataFrame, rows: DataFrame, keys: Sequence[str], zero_columns: Sequence[str]
) -> DataFrame:
    """Every row of ``spine`` with the matching ``rows``; missing metrics become 0.

    ``rows`` whose keys are absent from the spine are dropped.
    """
    joined = spine.join(rows, list(keys), "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in zero_columns})


def join_calendar(calendar: DataFrame, daily: DataFrame) -> DataFrame:
    """Only the days present both in the calendar and in ``daily`` (inner join)."""
    return calendar.select("date_day").join(daily, "date_day", "inner")
