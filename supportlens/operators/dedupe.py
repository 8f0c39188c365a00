"""Removing re-delivered rows.

The sync delivers some chats and messages more than once; rows that share a
``conversation_id`` (chats) or a ``conversation_part_id`` (parts) are identical
copies, so keeping any one of them keeps the whole truth.  ``dropDuplicates``
plans as a hash aggregate with a map-side partial step, so copies that sit in
the same input split collapse before the shuffle, and the shuffle key is the
row's own id -- evenly spread even when one conversation holds a large share of
all messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_chats(chats: DataFrame) -> DataFrame:
    """One row per ``conversation_id``."""
    return chats.dropDuplicates(["conversation_id"])


def distinct_parts(parts: DataFrame) -> DataFrame:
    """One row per ``conversation_part_id``; orphan parts are kept."""
    return parts.dropDuplicates(["conversation_part_id"])
