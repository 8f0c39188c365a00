"""Chat-level facts: one row per conversation with its reply and close durations.

Messages are reduced to one row per chat *before* they meet the chats, so a
conversation with millions of messages costs one row in the join: the
earliest flagged reply is a ``min`` that Spark pre-aggregates inside each
input split (duplicates of a message cannot change a minimum, so parts need
no deduplication here).  Chats are deduplicated on their own id; both sides
then arrive hash-partitioned on ``conversation_id`` and the join adds no
further shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.functions.time import utc_day, whole_seconds_between
from supportlens.operators.accounts import exclude_test_accounts
from supportlens.operators.dedupe import distinct_chats

# Chat columns the facts carry unless a job asks for more.
FACT_CHAT_COLUMNS = (
    "conversation_id",
    "client_id",
    "agent_assignee_id",
    "created_at_utc",
    "was_conversation_outside_office_hours",
    "rating",
    "first_closed_at_utc",
    "last_closed_at_utc",
)

# Columns of the published chat-level fact table.
CHAT_LEVEL_FACT_COLUMNS = (
    "conversation_id",
    "client_id",
    "agent_assignee_id",
    "created_at_utc",
    "created_day",
    "was_conversation_outside_office_hours",
    "rating",
    "first_agent_replied_at_utc",
    "seconds_to_first_reply",
    "seconds_to_first_close",
    "seconds_to_last_close",
)


def first_agent_replies(parts: DataFrame) -> DataFrame:
    """Earliest message per chat flagged as the first agent reply.

    False and NULL flags never count; several flagged messages resolve to the
    earliest.  Orphan parts are kept; the join with chats drops them.
    """
    return (
        parts.filter(F.col("is_first_agent_reply"))
        .groupBy("conversation_id")
        .agg(F.min("created_at_utc").alias("first_agent_replied_at_utc"))
    )


def with_durations(facts: DataFrame) -> DataFrame:
    """Add the creation day and whole-second durations to reply and closes."""
    created = F.col("created_at_utc")
    return facts.withColumns(
        {
            "created_day": utc_day(created),
            "seconds_to_first_reply": whole_seconds_between(created, F.col("first_agent_replied_at_utc")),
            "seconds_to_first_close": whole_seconds_between(created, F.col("first_closed_at_utc")),
            "seconds_to_last_close": whole_seconds_between(created, F.col("last_closed_at_utc")),
        }
    )


def chat_facts(
    chats: DataFrame,
    parts: DataFrame | None,
    accounts: DataFrame | None = None,
    extra_columns: Iterable[str] = (),
) -> DataFrame:
    """One row per distinct chat with its first reply and durations.

    ``accounts`` given: only real chats (known clients, test flag not true).
    ``parts`` None: the reply columns are NULL -- for jobs that never look at
    messages, so the plan does not read them.  Chats without parts are kept.
    """
    columns = list(dict.fromkeys([*FACT_CHAT_COLUMNS, *extra_columns]))
    rows = chats.select(*columns)
    if accounts is not None:
        rows = exclude_test_accounts(rows, accounts)
    rows = distinct_chats(rows)
    if parts is None:
        facts = rows.withColumn("first_agent_replied_at_utc", F.lit(None).cast("timestamp_ntz"))
    else:
        facts = rows.join(first_agent_replies(parts), "conversation_id", "left")
    return with_durations(facts)


def chat_level_facts(chats: DataFrame, parts: DataFrame) -> DataFrame:
    """The published chat-level fact table: every chat, no client filter."""
    return chat_facts(chats, parts).select(*CHAT_LEVEL_FACT_COLUMNS)
