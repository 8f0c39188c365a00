"""How agents share the work: handovers between them and chats held at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supportlens.functions.text import normalise_label
from supportlens.functions.time import epoch_micro, epoch_second, utc_day, whole_seconds_between
from supportlens.operators.accounts import exclude_test_accounts
from supportlens.operators.dedupe import distinct_parts
from supportlens.operators.running import neighbours
from supportlens.plans.kpis import real_chat_facts
from supportlens.sources.tables import Sources

#: Messages of one chat and agent events are put in order within spans of this length only.
MESSAGE_SLICE_SECONDS = 60
EVENT_SLICE_SECONDS = 3600


def agent_handovers(sources: Sources, slice_seconds: int = MESSAGE_SLICE_SECONDS) -> DataFrame:
    """Per pair of agents: how often the second followed the first within a real chat,
    in how many chats, and the mean seconds between their messages.

    Messages are ordered within a minute of a chat and carried over to its next
    busy minute, so a chat with a large share of all messages is dealt over many
    tasks.  Chats are matched last, on handovers alone.
    """
    parts = sources.read("chat_parts", ["author_type", "author_id"])
    by_agent = (normalise_label("author_type") == "admin") & F.col("author_id").isNotNull()
    messages = distinct_parts(
        parts.filter(by_agent).select("conversation_part_id", "conversation_id", "created_at_utc", "author_id")
    )
    pairs = neighbours(
        messages,
        "conversation_id",
        F.floor(epoch_second("created_at_utc") / slice_seconds),
        ["created_at_utc", "conversation_part_id"],
        ["author_id"],
    ).filter("before.author_id <> after.author_id")
    per_chat = pairs.groupBy(
        "conversation_id",
        F.col("before.author_id").alias("from_agent_id"),
        F.col("after.author_id").alias("to_agent_id"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(whole_seconds_between(F.col("before.created_at_utc"), F.col("after.created_at_utc"))).alias("seconds"),
    )
    real = exclude_test_accounts(sources.chats.select("conversation_id", "client_id"), sources.accounts)
    per_chat = per_chat.join(real, "conversation_id", "left_semi")
    return per_chat.groupBy("from_agent_id", "to_agent_id").agg(
        F.sum("n").alias("handover_count"),
        F.count(F.lit(1)).alias("chat_count"),
        (F.sum("seconds") / F.sum("n")).alias("avg_gap_seconds"),
    )


def agent_peak_open_chats_daily(sources: Sources, slice_seconds: int = EVENT_SLICE_SECONDS) -> DataFrame:
    """Per calendar day and assigned agent (NULL for unassigned chats): the most real
    chats open at one moment and the first moment with that many.

    Openings add one and first closes take one away; a close at the moment of an
    opening comes off with it.  The running count is taken within an hour of an
    agent, and each hour starts from the sum of those before it.  Every midnight
    takes part with a change of zero, so chats held over a quiet day count too.
    """
    agent = "agent_assignee_id"
    facts = real_chat_facts(sources, with_parts=False)
    held = facts.filter("first_closed_at_utc is null or first_closed_at_utc > created_at_utc")
    changes = F.array(
        F.struct(F.col("created_at_utc").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("first_closed_at_utc").alias("at"), F.lit(-1).alias("change")),
    )
    events = held.select(agent, F.explode(changes).alias("e")).select(agent, "e.at", "e.change").filter("at is not null")
    events = events.groupBy(agent, "at").agg(F.sum("change").alias("change"))

    days = sources.calendar_days.select("date_day")
    last_day = days.agg(F.max("date_day")).scalar()
    since = events.groupBy(agent).agg(F.min(utc_day("at")).alias("since")).filter(F.col("since") <= last_day)
    midnights = since.select(agent, F.explode(F.sequence("since", last_day)).alias("date_day")).join(days, "date_day", "left_semi")
    events = events.union(midnights.select(agent, F.col("date_day").cast("timestamp_ntz"), F.lit(0).cast("bigint")))
    events = events.groupBy(agent, "at").agg(F.sum("change").alias("change"))

    sliced = events.withColumn("_slice", F.floor(epoch_second("at") / slice_seconds))
    within = Window.partitionBy(agent, "_slice").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = sliced.withColumn("open", F.sum("change").over(within))
    # Of equal counts the earliest moment is the largest by its negative.
    highest = F.max(F.struct("open", (-epoch_micro("at")).alias("early"), "at")).alias("top")
    slices = running.groupBy(agent, "_slice").agg(F.sum("change").alias("change"), highest)
    earlier = Window.partitionBy(agent).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peaks = slices.select(agent, (carried + F.col("top.open")).alias("open"), F.col("top.early").alias("early"), F.col("top.at").alias("at"))
    daily = peaks.groupBy(utc_day("at").alias("date_day"), agent).agg(F.max(F.struct("open", "early", "at")).alias("top"))
    return (
        daily.filter("top.open > 0")
        .join(days, "date_day", "left_semi")
        .select("date_day", agent, F.col("top.open").alias("peak_open_count"), F.col("top.at").alias("peak_at_utc"))
    )
