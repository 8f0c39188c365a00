"""Per-agent backlog on a hand-made fixture, against values worked out by hand
and against its chat-by-chat DuckDB statement.

All rows are made up for the test.  The calendar runs 2024-01-02 .. 01-06
without 01-04.  Agent 7 holds chat 1 (created before the calendar, first
closed 01-05) and chat 2 (created 01-03, never closed, delivered twice) and
chat 6 (no creation time, so never in the backlog).  Chat 3 has no agent and
is closed before it was created.  Agent 8 has chat 4, opened and closed on
01-02, and chat 5 of a test account.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from edge_fixture import schema_of
from oracle import assert_same_rows
from supportlens import jobs
from supportlens.reference_sql import reference_sql


def _ts(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat("2024-" + text) if text else None


# (id, client, agent, created, first closed)
CHATS = [
    (1, 1, 7, "01-01 09:00:00", "01-05 12:00:00"),
    (2, 1, 7, "01-03 10:00:00", None),
    (2, 1, 7, "01-03 10:00:00", None),
    (3, 1, None, "01-02 08:00:00", "01-01 08:00:00"),
    (4, 1, 8, "01-02 10:00:00", "01-02 11:00:00"),
    (5, 2, 8, "01-02 10:00:00", None),
    (6, 1, 7, None, "01-03 09:00:00"),
]
ACCOUNTS = [(1, None), (2, True)]
DAYS = ["01-02", "01-03", "01-05", "01-06"]


@pytest.fixture(scope="module")
def backlog_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("backlog"))
    chats = [
        (cid, client, 100 + cid, agent, _ts(created), closed is None, "open", None, False, _ts(closed), _ts(closed))
        for cid, client, agent, created, closed in CHATS
    ]
    tables = {
        "chats": chats,
        "chat_parts": [(1, 1, _ts("01-01 09:00:30"), None, "comment", True)],
        "accounts": ACCOUNTS,
        "calendar_days": [(dt.date.fromisoformat("2024-" + d),) for d in DAYS],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schema_of(name)).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def test_agent_backlog_by_hand(spark, backlog_dir):
    got = {
        (r["date_day"], r["agent_assignee_id"]): (r["backlog_count"], r["new_chat_count"], r["closed_count"])
        for r in jobs.agent_backlog_daily(spark, backlog_dir).collect()
    }
    d = dt.date
    assert got == {
        (d(2024, 1, 2), 7): (1, 0, 0),
        (d(2024, 1, 3), 7): (2, 1, 0),
        (d(2024, 1, 5), 7): (1, 0, 1),
        (d(2024, 1, 6), 7): (1, 0, 0),
        (d(2024, 1, 2), None): (0, 1, 0),
        (d(2024, 1, 2), 8): (0, 1, 1),
    }


def test_agent_backlog_matches_statement(spark, backlog_dir):
    result = jobs.agent_backlog_daily(spark, backlog_dir)
    assert assert_same_rows(result, backlog_dir, reference_sql("agent_backlog_daily")) == 6


def test_agent_backlog_sums_to_daily_backlog(spark, sf001):
    per_agent = jobs.agent_backlog_daily(spark, sf001).groupBy("date_day").sum("backlog_count")
    totals = {r[0]: r[1] for r in per_agent.collect()}
    for r in jobs.first_close_backlog_daily(spark, sf001).collect():
        assert totals.get(r["date_day"], 0) == r["backlog_count"]


def test_daily_backlog_skips_chats_without_creation_time(spark, backlog_dir):
    got = {
        r["date_day"]: (r["backlog_count"], r["new_chat_count"], r["closed_count"])
        for r in jobs.first_close_backlog_daily(spark, backlog_dir).collect()
    }
    d = dt.date
    # Chat 6 has no creation time: it is closed on 01-03 but never in the backlog.
    assert got == {
        d(2024, 1, 2): (1, 2, 1),
        d(2024, 1, 3): (2, 1, 1),
        d(2024, 1, 5): (1, 0, 1),
        d(2024, 1, 6): (1, 0, 0),
    }
    assert assert_same_rows(
        jobs.first_close_backlog_daily(spark, backlog_dir), backlog_dir, reference_sql("first_close_backlog_daily")
    ) == 4
