"""Data-quality views of the sources: dirt that changes the KPIs.

Message-level checks reduce messages per conversation with aggregations
(which Spark pre-aggregates inside each input split), so the integration
conversation that holds a large share of all messages never lands in one
task whole.  The one check that needs message order -- the longest silence
in a chat -- orders messages within one-minute slices of a conversation and
then stitches the slices together, for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supportlens.functions.text import normalise_label
from supportlens.functions.time import epoch_micro, exact_seconds_between, utc_day
from supportlens.operators.accounts import chats_with_unknown_client as _unknown_client
from supportlens.operators.chat_facts import chat_facts
from supportlens.operators.dedupe import distinct_chats, distinct_parts
from supportlens.sources.tables import Sources


def dedupe_chats(sources: Sources) -> DataFrame:
    """Chats with re-delivered rows removed: one row per conversation, all columns."""
    return distinct_chats(sources.chats)


def dedupe_chat_parts(sources: Sources) -> DataFrame:
    """Messages with re-delivered rows removed: one row per part, all columns."""
    return distinct_parts(sources.chat_parts)


def chats_with_unknown_client(sources: Sources) -> DataFrame:
    """Chats whose client is NULL or unknown, which every KPI drops."""
    chats = distinct_chats(sources.chats.select("conversation_id", "client_id", "created_at_utc"))
    return _unknown_client(chats, sources.accounts).select(
        "conversation_id", "client_id", "created_at_utc", "reason"
    )


def chats_without_parts(sources: Sources) -> DataFrame:
    """Chats with no message at all, which the original inner join loses."""
    chats = distinct_chats(sources.chats.select("conversation_id", "client_id", "created_at_utc"))
    # One id per conversation first: an anti join cannot split a busy right side.
    return chats.join(sources.chat_parts.select("conversation_id").distinct(), "conversation_id", "left_anti")


def orphan_chat_parts(sources: Sources) -> DataFrame:
    """Messages whose chat is missing from the chats table (one row per part)."""
    parts = distinct_parts(sources.chat_parts.select("conversation_part_id", "conversation_id", "created_at_utc"))
    return parts.join(sources.chats.select("conversation_id"), "conversation_id", "left_anti").select(
        "conversation_part_id", "conversation_id", "created_at_utc"
    )


def multiple_first_reply_chats(sources: Sources) -> DataFrame:
    """Chats in which two or more messages carry the first-agent-reply flag."""
    columns = ("conversation_part_id", "conversation_id", "created_at_utc")
    flagged = distinct_parts(sources.chat_parts.filter("is_first_agent_reply").select(*columns))
    per_chat = flagged.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("flagged_part_count"),
        F.min("created_at_utc").alias("earliest_flagged_at_utc"),
        F.max("created_at_utc").alias("latest_flagged_at_utc"),
    )
    repeated = per_chat.filter(F.col("flagged_part_count") >= 2)
    return repeated.join(sources.chats.select("conversation_id"), "conversation_id", "left_semi")


def negative_duration_chats(sources: Sources) -> DataFrame:
    """Chats whose first reply or closes are stamped before the chat was created."""
    facts = chat_facts(sources.chats, sources.chat_parts)
    durations = ("seconds_to_first_reply", "seconds_to_first_close", "seconds_to_last_close")
    negative = F.lit(False)
    for d in durations:
        negative = negative | F.coalesce(F.col(d) < 0, F.lit(False))
    return facts.filter(negative).select("conversation_id", *durations)


HOT_CONVERSATIONS = 20


def hot_conversations_top(sources: Sources, top: int = HOT_CONVERSATIONS) -> DataFrame:
    """The conversations with the most distinct messages (orphans included)."""
    parts = distinct_parts(sources.chat_parts.select("conversation_part_id", "conversation_id", "created_at_utc"))
    per_chat = parts.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("part_count"),
        F.min("created_at_utc").alias("first_part_at_utc"),
        F.max("created_at_utc").alias("last_part_at_utc"),
    )
    # A distributed top-k: each task keeps its best ``top`` rows before the merge.
    best = per_chat.orderBy(F.desc("part_count"), F.asc("conversation_id")).limit(top)
    ranked = best.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy().orderBy(F.desc("part_count"), F.asc("conversation_id"))).cast(
            "int"
        ),
    )
    return ranked.select("rank", "conversation_id", "part_count", "first_part_at_utc", "last_part_at_utc")


# Part types counted separately; everything else (NULL included) is "other".
COUNTED_PART_TYPES = ("comment", "note", "assignment", "close")


def chat_part_type_counts(sources: Sources) -> DataFrame:
    """Per chat, its distinct messages by normalised type; partless chats get zeros."""
    parts = distinct_parts(sources.chat_parts.select("conversation_part_id", "conversation_id", "part_type"))
    parts = parts.withColumn("_type", normalise_label("part_type"))
    counts = [F.count_if(F.col("_type") == t).alias(f"{t}_count") for t in COUNTED_PART_TYPES]
    per_chat = parts.groupBy("conversation_id").agg(F.count(F.lit(1)).alias("part_count"), *counts)
    per_chat = per_chat.withColumn(
        "other_count",
        F.col("part_count") - sum((F.col(f"{t}_count") for t in COUNTED_PART_TYPES), F.lit(0)),
    )
    chats = distinct_chats(sources.chats.select("conversation_id"))
    columns = ["part_count", *[f"{t}_count" for t in COUNTED_PART_TYPES], "other_count"]
    joined = chats.join(per_chat, "conversation_id", "left")
    return joined.select(
        "conversation_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in columns]
    )


# Width of the slices a conversation's messages are ordered in (seconds).
GAP_SLICE_SECONDS = 60


def longest_idle_gap_per_chat(sources: Sources, slice_seconds: int = GAP_SLICE_SECONDS) -> DataFrame:
    """Per chat with two or more messages: the longest silence between consecutive ones.

    Messages are ordered inside (conversation, time slice) partitions; the
    gap across a slice border is the next non-empty slice's first message
    minus this slice's last one, found by ordering the per-slice summaries.
    Orphans leave last, on one row per conversation: matching messages with
    chats earlier would deal them out by conversation alone, and the ordering
    would then keep a busy conversation in one task.
    """
    parts = distinct_parts(sources.chat_parts.select("conversation_part_id", "conversation_id", "created_at_utc"))
    parts = parts.withColumn("_slice", F.floor(epoch_micro("created_at_utc") / F.lit(slice_seconds * 1_000_000)))
    in_slice = Window.partitionBy("conversation_id", "_slice").orderBy("created_at_utc", "conversation_part_id")
    inner_gaps = parts.withColumn(
        "_gap", exact_seconds_between(F.lag("created_at_utc").over(in_slice), F.col("created_at_utc"))
    )
    slices = inner_gaps.groupBy("conversation_id", "_slice").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("_gap").alias("_inner_max"),
        F.min("created_at_utc").alias("_first"),
        F.max("created_at_utc").alias("_last"),
    )
    across = Window.partitionBy("conversation_id").orderBy("_slice")
    stitched = slices.withColumn(
        "_border_gap", exact_seconds_between(F.lag("_last").over(across), F.col("_first"))
    )
    per_chat = stitched.groupBy("conversation_id").agg(
        F.sum("_n").alias("part_count"),
        F.greatest(F.max("_inner_max"), F.max("_border_gap")).alias("max_gap_seconds"),
        F.max("_last").alias("last_part_at_utc"),
    )
    per_chat = per_chat.join(sources.chats.select("conversation_id"), "conversation_id", "left_semi")
    return per_chat.filter(F.col("part_count") >= 2).select(
        "conversation_id", F.col("part_count").cast("bigint"), "max_gap_seconds", "last_part_at_utc"
    )


ANOMALY_CHECKS = (
    "repeated_chat_rows",
    "repeated_part_rows",
    "chats_without_parts",
    "orphan_parts",
    "chats_null_client",
    "chats_unknown_client",
    "chats_test_client",
    "chats_multiple_first_replies",
    "chats_closed_before_created",
    "parts_before_chat",
    "chats_outside_calendar",
    "calendar_days_without_chats",
)


def source_anomaly_report(sources: Sources) -> DataFrame:
    """One row per known kind of dirt with the number of rows affected.

    Chat-level checks come out of a single aggregation over one row per chat
    (with its account and per-chat message summary attached); message-level
    and calendar checks are separate aggregations.  All twelve rows appear.
    """
    raw_chats = sources.chats.select(
        "conversation_id", "client_id", "created_at_utc", "first_closed_at_utc", "last_closed_at_utc"
    )
    raw_parts = sources.chat_parts.select(
        "conversation_part_id", "conversation_id", "created_at_utc", "is_first_agent_reply"
    )
    chats = distinct_chats(raw_chats)
    parts = distinct_parts(raw_parts)

    per_chat_parts = parts.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("_parts"),
        F.count_if(F.col("is_first_agent_reply")).alias("_flagged"),
    )
    accounts = sources.accounts.select("client_id", "is_test_account", F.lit(True).alias("_known"))
    chat_rows = chats.join(per_chat_parts, "conversation_id", "left").join(accounts, "client_id", "left")
    created = F.col("created_at_utc")
    chat_checks = chat_rows.agg(
        F.count_if(F.col("_parts").isNull()).alias("chats_without_parts"),
        F.count_if(F.col("client_id").isNull()).alias("chats_null_client"),
        F.count_if(F.col("client_id").isNotNull() & F.col("_known").isNull()).alias("chats_unknown_client"),
        F.count_if(F.col("is_test_account").eqNullSafe(True)).alias("chats_test_client"),
        F.count_if(F.col("_flagged") >= 2).alias("chats_multiple_first_replies"),
        F.count_if(
            F.coalesce(F.col("first_closed_at_utc") < created, F.lit(False))
            | F.coalesce(F.col("last_closed_at_utc") < created, F.lit(False))
        ).alias("chats_closed_before_created"),
    )
    repeated_chats = raw_chats.agg(
        (F.count(F.lit(1)) - F.count_distinct("conversation_id")).alias("repeated_chat_rows")
    )
    repeated_parts = raw_parts.agg(
        (F.count(F.lit(1)) - F.count_distinct("conversation_part_id")).alias("repeated_part_rows")
    )
    # Copies of a chat are identical, so whole rows can be told apart.  The join then deals
    # both sides anew instead of keeping the grouping by id, and can split a busy conversation.
    created_at = raw_chats.select("conversation_id", F.col("created_at_utc").alias("_chat_created")).distinct()
    part_checks = parts.join(created_at, "conversation_id", "left").agg(
        F.count_if(F.col("_chat_created").isNull()).alias("orphan_parts"),
        F.count_if(F.col("created_at_utc") < F.col("_chat_created")).alias("parts_before_chat"),
    )
    chat_days = chats.select(utc_day("created_at_utc").alias("date_day")).distinct()
    calendar = sources.calendar_days.select("date_day")
    outside_calendar = chats.withColumn("date_day", utc_day("created_at_utc")).join(
        calendar, "date_day", "left_anti"
    ).agg(F.count(F.lit(1)).alias("chats_outside_calendar"))
    empty_days = calendar.join(chat_days, "date_day", "left_anti").agg(
        F.count(F.lit(1)).alias("calendar_days_without_chats")
    )

    def as_rows(one_row: DataFrame) -> DataFrame:
        checks = F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("row_count"))
                    for c in one_row.columns
                ]
            )
        )
        return one_row.select(checks.alias("_c")).select("_c.check_name", "_c.row_count")

    parts_of_report = [repeated_chats, repeated_parts, chat_checks, part_checks, outside_calendar, empty_days]
    report = as_rows(parts_of_report[0])
    for piece in parts_of_report[1:]:
        report = report.unionByName(as_rows(piece))
    return report
