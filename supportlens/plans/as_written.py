"""The original KPI model as its SQL computes it, defects included.

The original joins every chat row to every message row, so its "chat" counts
are message counts and its means favour long conversations; its client filter
drops NULL test flags; its conditional counts count every row; and its
calendar join is inner.  These functions reproduce that output exactly so it
can be compared with the corrected mart.

Where the output is a daily rollup, the plan does not materialise the
message-level join: every chat row meets its messages only through their
count per conversation (pre-aggregated map-side, so a conversation holding a
large share of all messages costs one row), and the per-pair sums and means
are the count-weighted sums of the chat rows.  Only the message-level table
itself (:func:`enriched_chat_parts`) performs the fan-out join, where Spark's
adaptive skew handling splits a hot conversation across tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supportlens.functions.time import utc_day, whole_seconds_between
from supportlens.operators.accounts import filter_test_accounts_strict, join_clients
from supportlens.operators.calendar import join_calendar
from supportlens.sources.tables import Sources

# Columns of the original message-level table, in its order.
ENRICHED_COLUMNS = (
    "conversation_id",
    "conversation_part_id",
    "client_id",
    "author_contact_id",
    "agent_assignee_id",
    "created_at_utc",
    "is_currently_open",
    "status_label",
    "rating",
    "was_conversation_outside_office_hours",
    "part_created_at_utc",
    "part_updated_at_utc",
    "part_type",
    "is_first_agent_reply",
    "first_agent_replied_at_utc",
    "first_closed_at_utc",
    "last_closed_at_utc",
    "time_to_first_agent_reply_seconds",
    "time_to_first_close_seconds",
    "time_to_last_close_seconds",
    "is_first_conversation_part",
    "is_last_conversation_part",
)

MART_COLUMNS = (
    "date_day",
    "chat_count",
    "chats_outside_business_hours_count",
    "chats_inside_business_hours_count",
    "chat_reachability",
    "chat_avg_handling_time_seconds",
    "chat_avg_rating",
)


def _parts_renamed(parts: DataFrame) -> DataFrame:
    return parts.select(
        "conversation_id",
        "conversation_part_id",
        F.col("created_at_utc").alias("part_created_at_utc"),
        F.col("updated_at_utc").alias("part_updated_at_utc"),
        "part_type",
        "is_first_agent_reply",
    )


def join_chats_parts(chats: DataFrame, parts: DataFrame) -> DataFrame:
    """Inner join of chat rows and part rows on ``conversation_id``, rows as stored.

    Repeated rows on either side multiply; partless chats and orphan parts drop.
    """
    return chats.select("conversation_id", "created_at_utc").join(
        parts.select(
            "conversation_id",
            "conversation_part_id",
            F.col("created_at_utc").alias("part_created_at_utc"),
        ),
        "conversation_id",
        "inner",
    ).select("conversation_id", "conversation_part_id", "created_at_utc", "part_created_at_utc")


def _first_part_order(ts: str = "part_created_at_utc"):
    """Ascending order: earliest timestamp, NULLs last, then smallest part id."""
    return [F.col(ts).asc_nulls_last(), F.col("conversation_part_id").asc()]


def _last_part_order(ts: str = "part_created_at_utc"):
    """Descending order: latest timestamp, NULLs last, then largest part id."""
    return [F.col(ts).desc_nulls_last(), F.col("conversation_part_id").desc()]


def _matched_parts(chats: DataFrame, parts: DataFrame) -> DataFrame:
    """Part rows whose conversation appears in chats (a semi join: no multiplication)."""
    return _parts_renamed(parts).join(chats.select("conversation_id"), "conversation_id", "left_semi")


def _one_part_per_chat(chats: DataFrame, parts: DataFrame, end: Callable[[Column], Column]) -> DataFrame:
    """The part at one end (``F.min``: first, ``F.max``: last) of each conversation in chats.

    Parts are reduced to one row per conversation before they are shuffled, so a
    busy conversation reaches the join with chats as a single row.
    """
    ts = F.col("part_created_at_utc")
    nulls_last = ts.isNull() if end is F.min else ts.isNotNull()
    ends = _parts_renamed(parts).groupBy("conversation_id").agg(
        end(F.struct(nulls_last.alias("n"), ts, "conversation_part_id")).alias("end")
    )
    return ends.join(chats.select("conversation_id"), "conversation_id", "left_semi").select(
        "end.conversation_part_id", "conversation_id", "end.part_created_at_utc"
    )


def flag_first_part_global(chats: DataFrame, parts: DataFrame) -> DataFrame:
    """The single earliest part of the whole chat-part join.

    Planned as a distributed top-1: every task keeps its own best row and only
    those candidates meet in the final merge -- no global sort.
    """
    return _one_part_per_chat(chats, parts, F.min).orderBy(*_first_part_order()).limit(1)


def flag_last_part_global(chats: DataFrame, parts: DataFrame) -> DataFrame:
    """The single latest part of the whole chat-part join (distributed top-1)."""
    return _one_part_per_chat(chats, parts, F.max).orderBy(*_last_part_order()).limit(1)


def _enriched_rows(pairs: DataFrame) -> DataFrame:
    created = F.col("created_at_utc")
    replied = F.when(F.col("is_first_agent_reply"), F.col("part_created_at_utc"))
    return pairs.withColumns(
        {
            "rating": F.coalesce(F.col("rating"), F.lit(0)),
            "first_agent_replied_at_utc": replied,
        }
    ).withColumns(
        {
            "time_to_first_agent_reply_seconds": F.coalesce(
                whole_seconds_between(created, F.col("first_agent_replied_at_utc")), F.lit(0).cast("bigint")
            ),
            "time_to_first_close_seconds": F.coalesce(
                whole_seconds_between(created, F.col("first_closed_at_utc")), F.lit(0).cast("bigint")
            ),
            "time_to_last_close_seconds": F.coalesce(
                whole_seconds_between(created, F.col("last_closed_at_utc")), F.lit(0).cast("bigint")
            ),
        }
    )


_ENRICHED_CHAT_COLUMNS = (
    "conversation_id",
    "client_id",
    "author_contact_id",
    "agent_assignee_id",
    "created_at_utc",
    "is_currently_open",
    "status_label",
    "rating",
    "was_conversation_outside_office_hours",
    "first_closed_at_utc",
    "last_closed_at_utc",
)


def _with_copy_numbers(rows: DataFrame, key: str, wanted: list[Column], name: str) -> DataFrame:
    """Number the copies of the rows with a ``wanted`` key from 1; other rows get 0."""
    is_wanted = F.coalesce(F.col(key).isin(*wanted), F.lit(False))
    numbered = rows.filter(is_wanted).withColumn(name, F.row_number().over(Window.partitionBy(key).orderBy(key)))
    return rows.filter(~is_wanted).withColumn(name, F.lit(0)).unionByName(numbered)


def enriched_chat_parts(chats: DataFrame, parts: DataFrame) -> DataFrame:
    """The original message-level table with its whole-table first/last flags.

    The flags mark exactly one row each.  The winning messages come from two
    distributed top-1 scalar subqueries; only their copies, and those of their
    chats, are numbered before all chats and messages are joined, once.  Every
    other row is flagged false without any global ordering.
    """
    ends = flag_first_part_global(chats, parts), flag_last_part_global(chats, parts)
    part_ids = [end.select("conversation_part_id").scalar() for end in ends]
    chat_ids = [end.select("conversation_id").scalar() for end in ends]
    own = _with_copy_numbers(chats.select(*_ENRICHED_CHAT_COLUMNS), "conversation_id", chat_ids, "_chat_copy")
    messages = _with_copy_numbers(_parts_renamed(parts), "conversation_part_id", part_ids, "_part_copy")

    rows = _enriched_rows(own.join(messages, "conversation_id", "inner"))
    one = (F.col("_chat_copy") == 1) & (F.col("_part_copy") == 1)
    flags = [F.coalesce(one & (F.col("conversation_part_id") == part_id), F.lit(False)) for part_id in part_ids]
    return rows.withColumns({"is_first_conversation_part": flags[0], "is_last_conversation_part": flags[1]}).select(*ENRICHED_COLUMNS)


def _weighted_chat_rows(chats: DataFrame, parts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Chat rows that pass the original client filter, each with its number of part rows.

    A chat row stands for ``part_rows`` rows of the original join.
    """
    part_rows = parts.groupBy("conversation_id").agg(F.count(F.lit(1)).alias("part_rows"))
    kept = filter_test_accounts_strict(
        join_clients(
            chats.select(
                "conversation_id",
                "client_id",
                "created_at_utc",
                "rating",
                "was_conversation_outside_office_hours",
                "last_closed_at_utc",
            ),
            accounts,
        )
    )
    return kept.join(part_rows, "conversation_id", "inner").withColumns(
        {
            "date_day": utc_day("created_at_utc"),
            "handling": F.coalesce(
                whole_seconds_between("created_at_utc", "last_closed_at_utc"), F.lit(0).cast("bigint")
            ),
            "rating0": F.coalesce(F.col("rating"), F.lit(0)).cast("bigint"),
        }
    )


def daily_chat_aggregate(chats: DataFrame, parts: DataFrame, accounts: DataFrame) -> DataFrame:
    """The original daily rollup over pairs, before the calendar join.

    ``count(case when ... then 1 else 0 end)`` counts every pair, so the
    outside-hours and fast-reply counts equal the pair count, the inside count
    (outside minus total) is 0 and reachability is 1.
    """
    weighted = _weighted_chat_rows(chats, parts, accounts)
    daily = weighted.groupBy("date_day").agg(
        F.sum("part_rows").alias("chat_count"),
        F.sum(F.col("part_rows") * F.col("handling")).alias("_handling_sum"),
        F.sum(F.col("part_rows") * F.col("rating0")).alias("_rating_sum"),
    )
    pairs = F.col("chat_count")
    return daily.select(
        "date_day",
        pairs.alias("chat_count"),
        pairs.alias("chats_outside_business_hours_count"),
        (pairs - pairs).alias("chats_inside_business_hours_count"),
        pairs.alias("chat_first_response_60_sec_count"),
        (pairs.cast("double") / pairs.cast("double")).alias("chat_reachability"),
        (F.col("_handling_sum").cast("double") / pairs.cast("double")).alias("chat_avg_handling_time_seconds"),
        (F.col("_rating_sum").cast("double") / pairs.cast("double")).alias("chat_avg_rating"),
    )


def daily_kpis_as_written(sources: Sources) -> DataFrame:
    """The original mart: the daily rollup joined (inner) to the calendar."""
    daily = daily_chat_aggregate(sources.chats, sources.chat_parts, sources.accounts)
    zero_filled = daily.withColumns(
        {c: F.coalesce(F.col(c), F.lit(0)) for c in MART_COLUMNS[1:]}
    )
    return join_calendar(sources.calendar_days, zero_filled).select(*MART_COLUMNS)


def join_calendar_counts(chats: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct chats per creation day, only on days present in the calendar."""
    daily = chats.groupBy(utc_day("created_at_utc").alias("date_day")).agg(
        F.count_distinct("conversation_id").alias("chat_count")
    )
    return join_calendar(calendar, daily)


def flag_first_last_part_per_chat(chats: DataFrame, parts: DataFrame) -> DataFrame:
    """Flag each chat's first and last distinct message, ties broken by part id.

    Each chat's first and last part ids come from ``min``/``max`` over an
    ordering struct -- aggregates that Spark pre-aggregates per input split --
    and are joined back to the messages by message id, which spreads evenly
    however many messages one conversation has.
    NULL timestamps sort after all others in both directions.
    """
    matched = _matched_parts(chats, parts).select(
        "conversation_id", "conversation_part_id", "part_created_at_utc"
    ).dropDuplicates(["conversation_part_id"])
    ts, pid = F.col("part_created_at_utc"), F.col("conversation_part_id")
    ends = matched.groupBy("conversation_id").agg(
        F.min(F.struct(ts.isNull().alias("n"), ts.alias("t"), pid.alias("p"))).getField("p").alias("_first_id"),
        F.max(F.struct(ts.isNotNull().alias("n"), ts.alias("t"), pid.alias("p"))).getField("p").alias("_last_id"),
    )
    firsts = ends.select(F.col("_first_id").alias("conversation_part_id"), F.lit(True).alias("_first"))
    lasts = ends.select(F.col("_last_id").alias("conversation_part_id"), F.lit(True).alias("_last"))
    flagged = matched.join(firsts, "conversation_part_id", "left").join(lasts, "conversation_part_id", "left")
    return flagged.select(
        "conversation_id",
        "conversation_part_id",
        "part_created_at_utc",
        F.coalesce("_first", F.lit(False)).alias("is_first_part"),
        F.coalesce("_last", F.lit(False)).alias("is_last_part"),
    )
