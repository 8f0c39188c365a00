"""The corrected KPI mart and its building blocks.

The corrected mart counts chats, not messages: it reduces messages to one
row per chat first (see :mod:`supportlens.operators.chat_facts`), keeps chats
without messages, treats a NULL test flag as a real client, counts a NULL
outside-hours flag as inside, counts unanswered chats as misses, skips
missing ratings and closes in the means, and puts every calendar day in the
result with zeros on quiet days.

Plan shape for the mart: one scan of each source with only the used columns;
the account and calendar joins are broadcast when their measured size allows
it; chats and first replies meet co-partitioned on ``conversation_id``; the
daily grouping aggregates partially before its shuffle, so its output is
bounded by the number of days, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.functions.kpi import (
    REPLY_THRESHOLD_SECONDS,
    answered_count,
    avg_handling_seconds,
    avg_rating,
    chat_count,
    outside_count,
    ratio,
)
from supportlens.operators.calendar import fill_calendar
from supportlens.operators.chat_facts import chat_facts
from supportlens.sources.tables import Sources

MART_COLUMNS = (
    "date_day",
    "chat_count",
    "chats_outside_business_hours_count",
    "chats_inside_business_hours_count",
    "chat_reachability",
    "chat_avg_handling_time_seconds",
    "chat_avg_rating",
)

_ZERO_FILLED = MART_COLUMNS[1:]


def real_chat_facts(sources: Sources, with_parts: bool = True, extra_columns=()) -> DataFrame:
    """Chat-level facts of real chats (known clients whose test flag is not true)."""
    parts = sources.chat_parts if with_parts else None
    return chat_facts(sources.chats, parts, sources.accounts, extra_columns)


def kpi_summary(facts: DataFrame, keys: list[str], threshold: int = REPLY_THRESHOLD_SECONDS) -> DataFrame:
    """The six corrected KPIs per group of ``keys``, over one row per chat."""
    grouped = facts.groupBy(*keys).agg(
        chat_count(),
        outside_count(),
        answered_count("answered_in_time_count", threshold),
        avg_handling_seconds(),
        avg_rating(),
    )
    return grouped.select(
        *keys,
        "chat_count",
        "chats_outside_business_hours_count",
        (F.col("chat_count") - F.col("chats_outside_business_hours_count")).alias(
            "chats_inside_business_hours_count"
        ),
        "answered_in_time_count",
        ratio("answered_in_time_count", "chat_count").alias("chat_reachability"),
        "chat_avg_handling_time_seconds",
        "chat_avg_rating",
    )


def daily_kpis(sources: Sources, threshold: int = REPLY_THRESHOLD_SECONDS) -> DataFrame:
    """The corrected daily mart: every calendar day, zeros where nothing happened."""
    facts = real_chat_facts(sources).withColumnRenamed("created_day", "date_day")
    daily = kpi_summary(facts, ["date_day"], threshold)
    filled = fill_calendar(sources.calendar_days.select("date_day"), daily, ["date_day"], _ZERO_FILLED)
    return filled.select(*MART_COLUMNS)


def business_hours_split(sources: Sources) -> DataFrame:
    """Per creation day with real chats: total, outside and inside office hours."""
    facts = real_chat_facts(sources, with_parts=False)
    daily = facts.groupBy(F.col("created_day").alias("date_day")).agg(chat_count(), outside_count())
    return daily.withColumn(
        "chats_inside_business_hours_count",
        F.col("chat_count") - F.col("chats_outside_business_hours_count"),
    )


def first_response_sla(sources: Sources, threshold: int = REPLY_THRESHOLD_SECONDS) -> DataFrame:
    """Per creation day: chats, chats answered within ``threshold`` seconds, their share."""
    facts = real_chat_facts(sources)
    daily = facts.groupBy(F.col("created_day").alias("date_day")).agg(
        chat_count(), answered_count("chat_first_response_60_sec_count", threshold)
    )
    return daily.withColumn(
        "chat_reachability", ratio("chat_first_response_60_sec_count", "chat_count")
    )


def handling_and_rating_averages(sources: Sources) -> DataFrame:
    """Per creation day: mean handling time and rating, each chat weighed once."""
    facts = real_chat_facts(sources, with_parts=False)
    return facts.groupBy(F.col("created_day").alias("date_day")).agg(
        F.count("seconds_to_last_close").alias("closed_chat_count"),
        avg_handling_seconds(),
        F.count("rating").alias("rated_chat_count"),
        avg_rating(),
    )


def fill_calendar_gaps(sources: Sources) -> DataFrame:
    """Real-chat counts for every calendar day, 0 on days without chats."""
    facts = real_chat_facts(sources, with_parts=False)
    daily = facts.groupBy(F.col("created_day").alias("date_day")).agg(chat_count())
    return fill_calendar(sources.calendar_days.select("date_day"), daily, ["date_day"], ["chat_count"])


def _calendar_period_kpis(sources: Sources, period: str, threshold: int) -> DataFrame:
    """KPIs per calendar period column (``iso_week`` or ``month_start``), every period present."""
    calendar = sources.read("calendar_days", [period]).select("date_day", period)
    facts = real_chat_facts(sources).join(
        calendar.withColumnRenamed("date_day", "created_day"), "created_day", "inner"
    )
    summary = kpi_summary(facts, [period], threshold)
    filled = fill_calendar(calendar.select(period).distinct(), summary, [period], _ZERO_FILLED)
    return filled.select(period, *MART_COLUMNS[1:])


def weekly_kpis(sources: Sources, threshold: int = REPLY_THRESHOLD_SECONDS) -> DataFrame:
    """Corrected KPIs per ISO week of the calendar, over the week's chats."""
    return _calendar_period_kpis(sources, "iso_week", threshold)


def monthly_kpis(sources: Sources, threshold: int = REPLY_THRESHOLD_SECONDS) -> DataFrame:
    """Corrected KPIs per calendar month, over the month's chats."""
    return _calendar_period_kpis(sources, "month_start", threshold)


_GROUP_KPI_COLUMNS = (
    "chat_count",
    "answered_in_time_count",
    "chat_reachability",
    "chat_avg_handling_time_seconds",
    "chat_avg_rating",
)


def agent_daily_kpis(sources: Sources, threshold: int = REPLY_THRESHOLD_SECONDS) -> DataFrame:
    """KPIs per creation day and assigned agent; unassigned chats group under NULL."""
    facts = real_chat_facts(sources).withColumnRenamed("created_day", "date_day")
    return kpi_summary(facts, ["date_day", "agent_assignee_id"], threshold).select(
        "date_day", "agent_assignee_id", *_GROUP_KPI_COLUMNS
    )


def client_monthly_kpis(sources: Sources, threshold: int = REPLY_THRESHOLD_SECONDS) -> DataFrame:
    """KPIs per client account and creation month, for account reviews."""
    facts = real_chat_facts(sources).withColumn("month_start", F.trunc("created_day", "month"))
    return kpi_summary(facts, ["client_id", "month_start"], threshold).select(
        "client_id", "month_start", *_GROUP_KPI_COLUMNS
    )


def daily_kpis_by_channel(sources: Sources, threshold: int = REPLY_THRESHOLD_SECONDS) -> DataFrame:
    """Per creation day and inbound channel: volume and first-response share."""
    chats = sources.read("chats", ["source_channel"])
    facts = chat_facts(chats, sources.chat_parts, sources.accounts, ["source_channel"])
    daily = facts.groupBy(F.col("created_day").alias("date_day"), "source_channel").agg(
        chat_count(), answered_count("answered_in_time_count", threshold)
    )
    return daily.withColumn("chat_reachability", ratio("answered_in_time_count", "chat_count"))


def monthly_kpis_by_plan_tier(sources: Sources, threshold: int = REPLY_THRESHOLD_SECONDS) -> DataFrame:
    """Per creation month and the client's plan tier: volume, first-response share, rating."""
    tiers = sources.read("accounts", ["plan_tier"]).select("client_id", "plan_tier")
    facts = real_chat_facts(sources).join(tiers, "client_id", "inner")
    monthly = facts.groupBy(F.trunc("created_day", "month").alias("month_start"), "plan_tier").agg(
        chat_count(), answered_count("answered_in_time_count", threshold), avg_rating()
    )
    return monthly.select(
        "month_start",
        "plan_tier",
        "chat_count",
        "answered_in_time_count",
        ratio("answered_in_time_count", "chat_count").alias("chat_reachability"),
        "chat_avg_rating",
    )


def hours_group() -> F.Column:
    """'outside' when the outside-hours flag is true, else 'inside'."""
    return F.when(F.col("was_conversation_outside_office_hours").eqNullSafe(True), "outside").otherwise(
        "inside"
    )


def sla_by_office_hours_flag(sources: Sources, threshold: int = REPLY_THRESHOLD_SECONDS) -> DataFrame:
    """Per creation day and office-hours group: first-response share."""
    facts = real_chat_facts(sources)
    daily = facts.groupBy(F.col("created_day").alias("date_day"), hours_group().alias("hours_group")).agg(
        chat_count(), answered_count("answered_in_time_count", threshold)
    )
    return daily.withColumn("reachability", ratio("answered_in_time_count", "chat_count"))


def channel_hours_cube(sources: Sources, threshold: int = REPLY_THRESHOLD_SECONDS) -> DataFrame:
    """Volume and first-response share for every channel x office-hours group,
    with subtotals per channel, per group and a grand total (a CUBE)."""
    chats = sources.read("chats", ["source_channel"])
    facts = chat_facts(chats, sources.chat_parts, sources.accounts, ["source_channel"]).withColumn(
        "hours_group", hours_group()
    )
    cube = facts.cube("source_channel", "hours_group").agg(
        F.grouping("source_channel").cast("boolean").alias("channel_total"),
        F.grouping("hours_group").cast("boolean").alias("hours_total"),
        chat_count(),
        answered_count("answered_in_time_count", threshold),
    )
    return cube.select(
        "source_channel",
        "hours_group",
        "channel_total",
        "hours_total",
        "chat_count",
        "answered_in_time_count",
        ratio("answered_in_time_count", "chat_count").alias("chat_reachability"),
    )


def kpi_rollup(sources: Sources, threshold: int = REPLY_THRESHOLD_SECONDS) -> DataFrame:
    """Volume and first-response share per day, month, year and overall.

    One ROLLUP over (year, month, day): day rows roll up into months, months
    into years and years into the total, computed in a single aggregation.
    """
    facts = real_chat_facts(sources).withColumns(
        {
            "year_start": F.trunc("created_day", "year"),
            "month_start": F.trunc("created_day", "month"),
        }
    )
    rolled = facts.rollup("year_start", "month_start", "created_day").agg(
        F.grouping_id().alias("gid"),
        chat_count(),
        answered_count("answered_in_time_count", threshold),
    )
    level = (
        F.when(F.col("gid") == 0, "day")
        .when(F.col("gid") == 1, "month")
        .when(F.col("gid") == 3, "year")
        .otherwise("all")
    )
    period = (
        F.when(F.col("gid") == 0, F.col("created_day"))
        .when(F.col("gid") == 1, F.col("month_start"))
        .when(F.col("gid") == 3, F.col("year_start"))
    )
    return rolled.select(
        level.alias("level"),
        period.alias("period_start"),
        "chat_count",
        "answered_in_time_count",
        ratio("answered_in_time_count", "chat_count").alias("chat_reachability"),
    )
