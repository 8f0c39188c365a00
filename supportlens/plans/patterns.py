"""Patterns over time that call for someone to act: clients kept waiting day after
day, volumes that break with their past, chats that stay unsolved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supportlens.functions.kpi import REPLY_THRESHOLD_SECONDS, answered_count, chat_count, ratio
from supportlens.functions.time import whole_seconds_between
from supportlens.operators.running import running_sum
from supportlens.plans.kpis import real_chat_facts
from supportlens.sources.tables import Sources

#: Share of chats to be answered in time on a good day.
TARGET_SHARE = 0.8
#: Past weeks that a day's volume is compared with.
PAST_WEEKS = 8
#: How many usual deviations make a volume an anomaly.
ANOMALY_DEVIATIONS = 4
#: Times to close are put in order within ranges of this many seconds only.
SURVIVAL_SLICE_SECONDS = 3600


def client_reachability_streaks(
    sources: Sources, target: float = TARGET_SHARE, threshold: int = REPLY_THRESHOLD_SECONDS
) -> DataFrame:
    """Per client with such a day: the longest run of consecutive days below the target
    share of chats answered in time, the earliest of equally long ones.

    A day without real chats ends a run.  Days are ordered on one row per client
    and day, so a busy client sorts its days, not its chats.
    """
    daily = real_chat_facts(sources).groupBy("client_id", "created_day").agg(
        chat_count(), answered_count("in_time", threshold)
    )
    poor = daily.filter(F.col("in_time") < F.col("chat_count") * F.lit(str(target)).cast("decimal(10,6)"))
    # Consecutive days keep the same distance from their rank.
    rank = F.row_number().over(Window.partitionBy("client_id").orderBy("created_day"))
    runs = poor.withColumn("run", F.date_sub("created_day", rank)).groupBy("client_id", "run").agg(
        F.count(F.lit(1)).alias("days"), F.min("created_day").alias("first"), F.max("created_day").alias("last")
    )
    longest = F.max(F.struct("days", (-F.unix_date("first")).alias("early"), "first", "last")).alias("top")
    return runs.groupBy("client_id").agg(longest).select(
        "client_id",
        F.col("top.days").alias("streak_days"),
        F.col("top.first").alias("first_day"),
        F.col("top.last").alias("last_day"),
    )


def _median(values, n: int):
    """Median of an array of an even number ``n`` of values."""
    ordered = F.array_sort(values)
    return (ordered[n // 2 - 1] + ordered[n // 2]) / 2


def daily_volume_anomalies(sources: Sources, weeks: int = PAST_WEEKS) -> DataFrame:
    """Per calendar day and inbound channel: real chats against the same weekday of the past weeks.

    The expected count is the median of those weeks, the usual deviation the median
    distance from it.  A day is an anomaly when it is off by more than
    ANOMALY_DEVIATIONS times that deviation, with at least 1 and the square root
    of the expected count taken for it.  Without all past days in the calendar
    nothing is expected.
    """
    facts = real_chat_facts(sources, with_parts=False, extra_columns=["source_channel"])
    counts = facts.groupBy("source_channel", F.col("created_day").alias("date_day")).agg(chat_count())
    days = sources.calendar_days.select("date_day")
    span = F.sequence(days.agg(F.min("date_day")).scalar(), days.agg(F.max("date_day")).scalar())
    grid = counts.select("source_channel").distinct().select("source_channel", F.explode(span).alias("date_day"))
    grid = grid.join(days, "date_day", "left_semi")
    same = grid["date_day"].eqNullSafe(counts["date_day"]) & grid["source_channel"].eqNullSafe(counts["source_channel"])
    filled = grid.join(counts, same, "left").select(
        grid["date_day"], grid["source_channel"], F.coalesce("chat_count", F.lit(0)).alias("chat_count")
    )
    weekday = Window.partitionBy("source_channel", F.weekday("date_day")).orderBy("date_day")
    past = weekday.rowsBetween(-weeks, -1)
    complete = F.lag("date_day", weeks).over(weekday) == F.date_sub("date_day", 7 * weeks)
    compared = filled.withColumn("_past", F.when(complete, F.collect_list("chat_count").over(past)))
    compared = compared.withColumn("expected_count", _median(F.col("_past"), weeks))
    off = F.transform("_past", lambda n: F.abs(n - F.col("expected_count")))
    compared = compared.withColumn("usual_deviation", _median(off, weeks))
    unit = F.greatest(F.lit(1.0), "usual_deviation", F.sqrt("expected_count"))
    is_anomaly = F.abs(F.col("chat_count") - F.col("expected_count")) > ANOMALY_DEVIATIONS * unit
    return compared.select(
        "date_day", "source_channel", "chat_count", "expected_count", "usual_deviation", is_anomaly.alias("is_anomaly")
    )


def first_close_survival(sources: Sources, slice_seconds: int = SURVIVAL_SLICE_SECONDS) -> DataFrame:
    """Per inbound channel and time to first close: the share of chats still open after it.

    The Kaplan-Meier estimate: a chat that is still open counts among those at risk
    up to the latest sync, instead of being left out.  Chats are first counted per
    channel and second, and those counts are summed up within ranges of time.
    """
    chats = sources.read("chats", ["source_channel", "updated_at_utc"])
    known_until = chats.agg(F.max("updated_at_utc")).scalar()
    facts = real_chat_facts(sources, with_parts=False, extra_columns=["source_channel"])
    until = F.coalesce("first_closed_at_utc", known_until)
    seconds = F.greatest(whole_seconds_between(F.col("created_at_utc"), until), F.lit(0))
    times = facts.select("source_channel", seconds.alias("seconds_open"), F.col("first_closed_at_utc").isNotNull().alias("closed"))
    counts = times.groupBy("source_channel", "seconds_open").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("closed").alias("closed_count")
    )
    counts = counts.withColumn("_longest_first", -F.col("seconds_open"))
    at_risk = running_sum(
        counts, ["source_channel"], F.floor(F.col("_longest_first") / slice_seconds), ["_longest_first"], "_n", "at_risk_count"
    ).filter("closed_count > 0")
    # Products are sums of logarithms; where every chat at risk closes, none is left.
    none_left = F.col("closed_count") == F.col("at_risk_count")
    at_risk = at_risk.withColumn("_log", F.when(none_left, 0.0).otherwise(F.log1p(-F.col("closed_count") / F.col("at_risk_count"))))
    share = running_sum(at_risk, ["source_channel"], F.floor(F.col("seconds_open") / slice_seconds), ["seconds_open"], "_log", "_total")
    return share.select(
        "source_channel",
        "seconds_open",
        "at_risk_count",
        "closed_count",
        F.when(none_left, 0.0).otherwise(F.exp("_total")).alias("still_open_share"),
    )
