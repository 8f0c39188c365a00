"""Required columns and types of the sources.

The platform export carries more columns than the jobs use, so a source is
accepted when it has at least the required columns at readable types; any
further columns pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import types as T

CHATS = "chats"
CHAT_PARTS = "chat_parts"
ACCOUNTS = "accounts"
CALENDAR_DAYS = "calendar_days"
OPENING_HOURS = "opening_hours"
SURVEY_ANSWERS = "survey_answers"

SOURCE_NAMES = (CHATS, CHAT_PARTS, ACCOUNTS, CALENDAR_DAYS)
# Tables only some reports need; snapshots and staging views leave them out.
REPORT_SOURCE_NAMES = (OPENING_HOURS, SURVEY_ANSWERS)

# Columns every job may rely on, per source, in the order they are reported.
REQUIRED_COLUMNS: dict[str, dict[str, T.DataType]] = {
    CHATS: {
        "conversation_id": T.LongType(),
        "client_id": T.LongType(),
        "author_contact_id": T.LongType(),
        "agent_assignee_id": T.LongType(),
        "created_at_utc": T.TimestampNTZType(),
        "is_currently_open": T.BooleanType(),
        "status_label": T.StringType(),
        "rating": T.IntegerType(),
        "was_conversation_outside_office_hours": T.BooleanType(),
        "first_closed_at_utc": T.TimestampNTZType(),
        "last_closed_at_utc": T.TimestampNTZType(),
    },
    CHAT_PARTS: {
        "conversation_part_id": T.LongType(),
        "conversation_id": T.LongType(),
        "created_at_utc": T.TimestampNTZType(),
        "updated_at_utc": T.TimestampNTZType(),
        "part_type": T.StringType(),
        "is_first_agent_reply": T.BooleanType(),
    },
    ACCOUNTS: {
        "client_id": T.LongType(),
        "is_test_account": T.BooleanType(),
    },
    CALENDAR_DAYS: {
        "date_day": T.DateType(),
    },
    OPENING_HOURS: {
        "client_id": T.LongType(),
        "time_zone": T.StringType(),
        "day_of_week": T.IntegerType(),
        "opens_minute": T.IntegerType(),
        "closes_minute": T.IntegerType(),
    },
    SURVEY_ANSWERS: {
        "survey_id": T.LongType(),
        "conversation_id": T.LongType(),
        "answered_at_utc": T.TimestampNTZType(),
        "score": T.IntegerType(),
    },
}

# Optional columns some reports read; validated only when a job asks for them.
OPTIONAL_COLUMNS: dict[str, dict[str, T.DataType]] = {
    CHATS: {
        "updated_at_utc": T.TimestampNTZType(),
        "source_channel": T.StringType(),
        "tags": T.ArrayType(T.StringType()),
        "rating_remark": T.StringType(),
    },
    CHAT_PARTS: {
        "author_type": T.StringType(),
        "author_id": T.LongType(),
        "body": T.StringType(),
    },
    ACCOUNTS: {
        "plan_tier": T.StringType(),
        "account_name": T.StringType(),
        "country_code": T.StringType(),
        "signed_up_at_utc": T.TimestampNTZType(),
    },
    CALENDAR_DAYS: {
        "day_of_week": T.IntegerType(),
        "iso_week": T.StringType(),
        "month_start": T.DateType(),
        "is_weekend": T.BooleanType(),
    },
}

# Widening casts that lose nothing; anything else is refused.
_SAFE_WIDENINGS: dict[type, tuple[type, ...]] = {
    T.LongType: (T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.ShortType, T.ByteType),
    T.DoubleType: (T.FloatType, T.IntegerType, T.ShortType, T.ByteType),
}


class SchemaError(ValueError):
    """A source lacks a required column or holds it at an unreadable type."""


def readable_as(actual: T.DataType, wanted: T.DataType) -> bool:
    """True when a column of type ``actual`` can be read as ``wanted`` exactly."""
    if actual == wanted:
        return True
    if isinstance(wanted, T.ArrayType) and isinstance(actual, T.ArrayType):
        return readable_as(actual.elementType, wanted.elementType)
    return isinstance(actual, _SAFE_WIDENINGS.get(type(wanted), ()))
