"""Aggregate expressions of the corrected KPIs, over chat-level facts.

Every expression weighs a chat once (the facts hold one row per chat) and
skips missing values, so they can be used under any grouping.  They are plain
built-in aggregates: Spark computes them partially on each input split and
merges the partial results after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First-response target of the service: a reply within one minute.
REPLY_THRESHOLD_SECONDS = 60


def answered_in_time(threshold: int = REPLY_THRESHOLD_SECONDS) -> Column:
    """True when the first reply came at most ``threshold`` seconds after creation.

    NULL for unanswered chats, which therefore never count as in time.
    """
    return F.col("seconds_to_first_reply") <= F.lit(threshold)


def is_outside_hours() -> Column:
    """The platform's outside-office-hours flag; NULL counts as inside."""
    return F.col("was_conversation_outside_office_hours").eqNullSafe(True)


def chat_count() -> Column:
    return F.count(F.lit(1)).alias("chat_count")


def outside_count(name: str = "chats_outside_business_hours_count") -> Column:
    return F.count_if(is_outside_hours()).alias(name)


def answered_count(name: str, threshold: int = REPLY_THRESHOLD_SECONDS) -> Column:
    return F.count_if(answered_in_time(threshold)).alias(name)


def avg_handling_seconds(name: str = "chat_avg_handling_time_seconds") -> Column:
    """Mean seconds to the last close over chats that have one."""
    return F.avg("seconds_to_last_close").cast("double").alias(name)


def avg_rating(name: str = "chat_avg_rating") -> Column:
    """Mean of the non-NULL ratings."""
    return F.avg("rating").cast("double").alias(name)


def ratio(numerator: str, denominator: str) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0."""
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double"))
