"""Time expressions on UTC wall-clock timestamps (``timestamp_ntz``).

All of them work on the stored wall-clock value and never consult the session
time zone, so a job gives the same days and durations wherever it runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_EPOCH_DAY = "1970-01-01"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_second(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock timestamp, rounding down.

    Built from the date and the hour, minute and second fields, which Spark
    reads from a ``timestamp_ntz`` without any time-zone conversion.
    """
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit(_EPOCH_DAY).cast("date")).cast("bigint")
    return (
        days * F.lit(_SECONDS_PER_DAY)
        + F.hour(ts).cast("bigint") * F.lit(3600)
        + F.minute(ts).cast("bigint") * F.lit(60)
        + F.second(ts).cast("bigint")
    )


def epoch_micro(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock timestamp, read
    from its fields like :func:`epoch_second`, without any time-zone conversion."""
    ts = _col(ts)
    minutes = F.datediff(F.to_date(ts), F.lit(_EPOCH_DAY).cast("date")).cast("bigint") * F.lit(1440) + (
        F.hour(ts).cast("bigint") * F.lit(60) + F.minute(ts).cast("bigint")
    )
    micros_in_minute = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint")
    return minutes * F.lit(60_000_000) + micros_in_minute


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` after truncating both to whole seconds.

    This counts second boundaries crossed: from 10:00:00.9 to 10:01:01.1 it is
    61, not the 60.2 elapsed.  Negative values are kept; NULL in gives NULL.
    """
    return epoch_second(end) - epoch_second(start)


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed seconds with microsecond precision, as a double.

    The difference of two wall-clock timestamps is a day-time interval that
    Spark computes without a time zone.
    """
    interval = (_col(end) - _col(start)).cast("interval second")
    return interval.cast("decimal(20,6)").cast("double")


def utc_day(ts: Column | str) -> Column:
    """The calendar date of a UTC wall-clock timestamp."""
    return F.to_date(_col(ts))


def month_start(ts_or_day: Column | str) -> Column:
    """First day of the month of a timestamp or date."""
    return F.trunc(F.to_date(_col(ts_or_day)), "month")


def year_start(ts_or_day: Column | str) -> Column:
    """1 January of the year of a timestamp or date."""
    return F.trunc(F.to_date(_col(ts_or_day)), "year")


def iso_day_of_week(ts_or_day: Column | str) -> Column:
    """ISO day of week, 1 = Monday .. 7 = Sunday."""
    return (F.weekday(F.to_date(_col(ts_or_day))) + 1).cast("int")


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0..23 of a wall-clock timestamp."""
    return F.hour(_col(ts)).cast("int")


def day_end(day: Column | str) -> Column:
    """The midnight that ends a date, as a wall-clock timestamp."""
    return F.date_add(_col(day), 1).cast("timestamp_ntz")
