"""How many agents each hour of the week needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.functions.kpi import REPLY_THRESHOLD_SECONDS
from supportlens.functions.time import exact_seconds_between, hour_of_day, iso_day_of_week
from supportlens.plans.kpis import real_chat_facts
from supportlens.sources.tables import Sources

#: Share of chats that should get their first reply in time.
SERVICE_LEVEL = 0.8


def agents_needed(chats_per_hour: Column, chat_seconds: Column, within: int = REPLY_THRESHOLD_SECONDS, level: float = SERVICE_LEVEL) -> Column:
    """Fewest agents with whom the share ``level`` of chats waits at most ``within`` seconds.

    Chats arrive at random, wait in one queue, and each agent handles one at a time (Erlang C).
    The chance that all agents are busy when nobody may wait is carried on from one agent
    to the next.  0 without chats; NULL if the time that a chat takes is unknown.
    """
    load = chats_per_hour * chat_seconds / 3600

    def one_more(state: Column, agents: Column) -> Column:
        busy = load * state["busy"] / (agents + load * state["busy"])
        waits = busy / (1 - load / agents * (1 - busy))
        enough = (agents > load) & (1 - waits * F.exp((load - agents) * within / chat_seconds) >= level)
        return F.struct(busy.alias("busy"), F.coalesce(state["agents"], F.when(enough, agents)).alias("agents"))

    # At two square roots above the load fewer than one chat in twenty waits at all.
    most = F.ceil(load + 2 * F.sqrt(load) + 3).cast("bigint")
    start = F.struct(F.lit(1.0).alias("busy"), F.lit(None).cast("bigint").alias("agents"))
    found = F.aggregate(F.sequence(F.lit(1).cast("bigint"), most), start, one_more, lambda state: state["agents"])
    return F.when(chats_per_hour == 0, F.lit(0).cast("bigint")).otherwise(found)


def agents_needed_by_hour(sources: Sources) -> DataFrame:
    """Chats an hour and agents needed for each of the 168 hours of a week, in UTC.

    A weekday's chats are divided by how often it occurs from the first to the last chat's day.
    A chat takes an agent from its first reply to its first close, the mean over all real
    chats closed after their reply.
    """
    facts = real_chat_facts(sources)
    busy = exact_seconds_between("first_agent_replied_at_utc", "first_closed_at_utc")
    by_hour = facts.groupBy("created_day", hour_of_day("created_at_utc").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("chats"), F.sum(F.when(busy > 0, busy)).alias("seconds"), F.count_if(busy > 0).alias("closed")
    )
    total = by_hour.agg(
        F.min("created_day").alias("first"), F.max("created_day").alias("last"), (F.sum("seconds") / F.nullif(F.sum("closed"), F.lit(0))).alias("chat_seconds")
    )
    days = total.select(F.explode(F.sequence("first", "last")).alias("day"))
    occurs = days.groupBy(iso_day_of_week("day").alias("day_of_week")).agg(F.count(F.lit(1)).alias("days"))
    chats = by_hour.groupBy(iso_day_of_week("created_day").alias("day_of_week"), "hour_of_day").agg(F.sum("chats").alias("chats"))

    hours = facts.sparkSession.range(168, numPartitions=1).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("day_of_week"), (F.col("id") % 24).cast("int").alias("hour_of_day"), F.lit(1).alias("_all")
    )
    rows = hours.join(chats, ["day_of_week", "hour_of_day"], "left").join(occurs, "day_of_week", "left")
    rows = rows.join(total.select(F.lit(1).alias("_all"), "chat_seconds"), "_all")
    rows = rows.withColumn("chats_per_hour", F.coalesce(F.col("chats") / F.col("days"), F.lit(0.0)))
    needed = agents_needed(F.col("chats_per_hour"), F.col("chat_seconds")).alias("agents_needed")
    return rows.select("day_of_week", "hour_of_day", "chats_per_hour", needed)
