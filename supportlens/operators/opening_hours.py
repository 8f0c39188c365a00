"""Time that counts only while a client's support is open.

Opening periods repeat every week on the clock of a time zone.  Between two
changes of that clock (daylight saving) the zone's distance from UTC is fixed,
so the open time of a client is there a weekly pattern in UTC.  ``weekly_patterns``
gives each client its few patterns with the span in which each holds, periods of
several zones merged; ``open_seconds`` then counts by arithmetic on whole weeks,
so a chat that lasts years costs no more than one of a minute.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supportlens.functions.time import epoch_second

_DAY = 86_400
_WEEK = 7 * _DAY
#: 1970-01-01 was a Thursday, three days after the week's start.
_EPOCH_IN_WEEK = 3 * _DAY
#: Halvings that narrow a day down to one second.
_HALVINGS = 17


def _offset(second: Column, zone: str = "time_zone") -> Column:
    """Seconds that a zone's clock is ahead of UTC at a moment."""
    utc = F.lit(datetime.datetime(1970, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(secs=second)
    return epoch_second(F.convert_timezone(F.lit("UTC"), F.col(zone), utc)) - second


def _known_zone(zone: str = "time_zone") -> Column:
    one = F.lit(1)
    return F.try_make_timestamp(F.lit(2000), one, one, one, one, one, F.col(zone)).isNotNull()


def clock_changes(zones: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """(time_zone, start, end, offset): the spans from ``first`` to the end of ``last``
    in which each zone keeps its distance from UTC, in epoch seconds.

    The first span starts and the last one ends far outside, so every moment has a span.
    """
    epoch = datetime.date(1970, 1, 1)
    bounds = [F.lit(days * _DAY).cast("bigint") for days in ((first - epoch).days, (last - epoch).days + 1, 1)]
    daily = zones.select("time_zone", F.explode(F.sequence(*bounds)).alias("at"))
    daily = daily.withColumn("offset", _offset(F.col("at")))
    in_zone = Window.partitionBy("time_zone").orderBy("at")
    changed = daily.withColumn("old", F.lag("offset").over(in_zone)).filter("old <> offset")

    def halve(span: Column, _: Column) -> Column:
        middle = F.floor((span["low"] + span["high"]) / 2)
        late = _offset(middle) == F.col("old")
        return F.struct(
            F.when(late, middle).otherwise(span["low"]).alias("low"), F.when(late, span["high"]).otherwise(middle).alias("high")
        )

    day_before = F.struct((F.col("at") - _DAY).alias("low"), F.col("at").alias("high"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(_HALVINGS)), day_before, halve)["high"]
    starts = changed.select("time_zone", found.alias("start"), "offset").union(
        daily.groupBy("time_zone").agg(F.lit(-(1 << 40)).alias("start"), F.min_by("offset", "at").alias("offset"))
    )
    end = F.lead("start", 1, 1 << 40).over(Window.partitionBy("time_zone").orderBy("start"))
    return starts.select("time_zone", "start", end.alias("end"), "offset")


def _merged(spans: Column) -> Column:
    """Sorted spans (opens, closes) with those that overlap or touch made one."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["opens"].alias("opens"), F.greatest(last["closes"], span["closes"]).alias("closes"))
        apart = (F.size(done) == 0) | (F.try_element_at(done, F.lit(-1))["closes"] < span["opens"])
        return F.when(apart, F.concat(done, F.array(span))).otherwise(
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))
        )

    none = F.array().cast("array<struct<opens:bigint,closes:bigint>>")
    return F.aggregate(F.array_sort(spans), none, add)


def weekly_patterns(opening_hours: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """(client_id, patterns), each pattern with its start and end and its open spans
    in seconds of the UTC week; rows of unknown zones are ignored."""
    hours = opening_hours.filter(_known_zone())
    clocks = clock_changes(hours.select("time_zone").distinct(), first, last)
    zoned = hours.select("client_id", "time_zone").distinct().join(clocks, "time_zone")

    # A client with several zones changes its pattern whenever one of the clocks does.
    starts = zoned.select("client_id", F.col("start").alias("from")).distinct()
    until = F.lead("from", 1, 1 << 40).over(Window.partitionBy("client_id").orderBy("from"))
    eras = starts.withColumn("until", until).join(zoned, "client_id").filter("from >= start and from < end")

    opens = (F.col("day_of_week") - 1) * _DAY + F.col("opens_minute") * 60 - F.col("offset")
    length = (F.col("closes_minute") - F.col("opens_minute")) * 60
    spans = eras.join(hours, ["client_id", "time_zone"]).select("client_id", "from", "until", F.pmod(opens, F.lit(_WEEK)).alias("opens"), length.alias("length"))
    closes = F.col("opens") + F.col("length")
    # A span that runs past the week's end goes on at its start.
    cut = F.array(
        F.struct(F.col("opens").cast("bigint").alias("opens"), F.least(closes, F.lit(_WEEK)).cast("bigint").alias("closes")),
        F.struct(F.lit(0).cast("bigint").alias("opens"), (closes - _WEEK).cast("bigint").alias("closes")),
    )
    spans = spans.select("client_id", "from", "until", F.explode(cut).alias("span")).filter("span.closes > span.opens")
    weekly = spans.groupBy("client_id", "from", "until").agg(_merged(F.collect_set("span")).alias("spans"))
    return weekly.groupBy("client_id").agg(F.collect_list(F.struct("from", "until", "spans")).alias("patterns"))


def open_seconds(start: Column, end: Column, patterns: str = "patterns") -> Column:
    """Open whole seconds from ``start`` until before ``end`` (epoch seconds); 0 if
    ``end`` comes first, NULL if either is."""

    def until(moment: Column, span: Column) -> Column:
        """Open seconds of one weekly span from a fixed Monday to the moment."""
        in_week, length = moment + _EPOCH_IN_WEEK, span["closes"] - span["opens"]
        rest = F.pmod(in_week, F.lit(_WEEK)) - span["opens"]
        return F.floor(in_week / _WEEK) * length + F.least(F.greatest(rest, F.lit(0)), length)

    def in_pattern(total: Column, pattern: Column) -> Column:
        low, high = F.greatest(start, pattern["from"]), F.least(end, pattern["until"])
        return total + F.aggregate(
            pattern["spans"], F.lit(0).cast("bigint"), lambda n, span: n + until(high, span) - until(low, span)
        )

    met = F.filter(patterns, lambda p: (p["from"] < end) & (p["until"] > start))
    counted = F.aggregate(met, F.lit(0).cast("bigint"), in_pattern)
    return F.when(end <= start, F.lit(0).cast("bigint")).when(end > start, counted)
