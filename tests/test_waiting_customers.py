"""The list of waiting customers as messages arrive late, twice or after a close.  All messages are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

from supportlens import jobs
from supportlens.streaming.waiting_customers import changed_chats
from table_writer import write_tables

START = dt.datetime(2024, 1, 1, 0, 0, 0, 250)


def _at(minute: int) -> dt.datetime:
    return START + dt.timedelta(minutes=minute)


def _message(part: int, chat: int, minute: int, author: str) -> dict:
    return {"conversation_part_id": part, "conversation_id": chat, "created_at_utc": _at(minute), "part_type": " Comment", "author_type": author}


def test_late_answers_closes_and_repeated_messages(spark, scratch):
    landing, more = os.path.join(scratch, "landing"), os.path.join(scratch, "more")
    closes = {1: None, 2: None, 3: _at(5), 4: None}
    chats = [
        {"conversation_id": c, "client_id": 1 + c // 4, "agent_assignee_id": 2**62 + 1 if c == 1 else None, "created_at_utc": START, "last_closed_at_utc": at}
        for c, at in closes.items()
    ]
    first = [
        _message(1, 1, 1, "user"), _message(2, 1, 3, "User "), _message(3, 2, 4, "user"), _message(4, 3, 5, "user"), _message(5, 3, 6, "user"),
        _message(6, 4, 1, "user"), _message(7, 1, 9, "bot"), _message(8, 5, 1, "user"),
    ]
    # An answer between the two messages of chat 1, one to chat 2 at the same moment, copies, and the chat of message 8.
    second = [_message(9, 1, 2, "admin"), _message(10, 2, 4, "admin"), _message(3, 2, 4, "user"), _message(2, 1, 3, "User ")]
    accounts = [{"client_id": 1}, {"client_id": 2, "is_test_account": True}]
    write_tables(spark, landing, chats=chats, chat_parts=first, accounts=accounts)
    write_tables(spark, more, chats=[{"conversation_id": 5, "client_id": 1, "created_at_utc": START}, chats[0]], chat_parts=second)
    options = {"warehouse": os.path.join(scratch, "warehouse"), "state_dir": os.path.join(scratch, "state")}

    def waiting() -> list[tuple]:
        return sorted(map(tuple, jobs.waiting_customers_streaming(spark, landing, **options).collect()))

    assert waiting() == [(1, 1, 2**62 + 1, _at(1), 2), (2, 1, None, _at(4), 1), (3, 1, None, _at(6), 1)]
    for name in ("chats", "chat_parts"):
        spark.read.parquet(f"{more}/{name}.parquet").write.mode("append").parquet(f"{landing}/{name}.parquet")
    want = [(1, 1, 2**62 + 1, _at(3), 1), (3, 1, None, _at(6), 1), (5, 1, None, _at(1), 1)]
    assert waiting() == want
    assert waiting() == want


def test_conversations_are_followed_without_a_python_call_for_each(spark, scratch):
    write_tables(spark, scratch, chats=[{"conversation_id": 1, "created_at_utc": START}], chat_parts=[_message(1, 1, 1, "user")])
    changed = changed_chats(spark, f"{scratch}/chats.parquet", f"{scratch}/chat_parts.parquet")
    plan = changed._jdf.queryExecution().analyzed().toString()
    assert changed.isStreaming and "Aggregate" in plan
    assert "Pandas" not in plan and "Python" not in plan
