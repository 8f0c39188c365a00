"""Agents needed by hour and recurring questions, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from math import ceil, exp, factorial

from pyspark.sql import functions as F

from supportlens.plans.messages import recurring_questions
from supportlens.plans.staffing import agents_needed, agents_needed_by_hour
from supportlens.sources.tables import Sources
from table_writer import write_tables

MONDAY = dt.datetime(2024, 4, 1, 9, 30)


def _fewest(chats_per_hour: float, seconds: float) -> int:
    """Erlang C as in textbooks, from powers and factorials."""
    load = chats_per_hour * seconds / 3600
    n = ceil(load + 1e-12)
    while True:
        if n > load:
            last = load**n / factorial(n) * n / (n - load)
            waits = last / (sum(load**k / factorial(k) for k in range(n)) + last)
            if 1 - waits * exp(-(n - load) * 60 / seconds) >= 0.8:
                return n
        n += 1


def test_agents_needed_equal_the_textbook_formula(spark):
    grid = [(c, s) for c in (0.01, 0.5, 3.0, 12.0, 40.0, 111.0) for s in (5.0, 300.0, 1800.0, 3600.0)]
    rows = spark.createDataFrame(grid, "c double, s double").select("c", "s", agents_needed(F.col("c"), F.col("s")).alias("n")).collect()
    assert [(r.c, r.s, r.n) for r in rows] == [(c, s, _fewest(c, s)) for c, s in grid]


def test_agents_by_hour_over_eight_days(spark, tmp_path):
    """Two Mondays, so each chat on a Monday counts half; only one chat is closed after its reply."""
    created = [MONDAY, MONDAY, MONDAY + dt.timedelta(days=1), MONDAY + dt.timedelta(days=7)]
    chats = [{"conversation_id": k, "client_id": 1, "created_at_utc": t, "first_closed_at_utc": created[0] + dt.timedelta(seconds=1810)} for k, t in enumerate(created)]
    parts = [
        {"conversation_part_id": k, "conversation_id": k, "created_at_utc": created[k] + dt.timedelta(seconds=10), "is_first_agent_reply": True} for k in (0, 2)
    ]
    folder = write_tables(spark, str(tmp_path / "some"), chats=[*chats, chats[0]], chat_parts=parts, accounts=[{"client_id": 1}])
    rows = {(r.day_of_week, r.hour_of_day): (r.chats_per_hour, r.agents_needed) for r in agents_needed_by_hour(Sources.from_folder(spark, folder)).collect()}
    assert len(rows) == 168
    assert {k: v for k, v in rows.items() if v != (0.0, 0)} == {(1, 9): (1.5, _fewest(1.5, 1800)), (2, 9): (1.0, _fewest(1.0, 1800))}

    unanswered = write_tables(spark, str(tmp_path / "none"), chats=chats, accounts=[{"client_id": 1}])
    needed = agents_needed_by_hour(Sources.from_folder(spark, unanswered)).filter("chats_per_hour > 0").collect()
    assert [r.agents_needed for r in needed] == [None, None]
    empty = write_tables(spark, str(tmp_path / "empty"))
    assert agents_needed_by_hour(Sources.from_folder(spark, empty)).filter("chats_per_hour = 0 and agents_needed = 0").count() == 168


def test_questions_in_the_same_words(spark, tmp_path):
    bodies = ["Where is my INVOICE?", " where is... my invoice 🙂", "Where is my invoice", "Is my invoice where?", "?!"]
    chats = [
        {"conversation_id": k, "client_id": 1 + k % 2, "created_at_utc": MONDAY, "author_contact_id": None if k == 2 else k, "last_closed_at_utc": MONDAY + dt.timedelta(seconds=60) if k == 1 else None}
        for k in range(5)
    ]
    parts = [
        {"conversation_part_id": 10 * k + j, "conversation_id": k, "created_at_utc": MONDAY + dt.timedelta(seconds=j), "part_type": "Comment ", "author_type": who, "body": text}
        for k, body in enumerate(bodies)
        for j, (who, text) in enumerate([("bot", "Hello"), ("user", "!"), (" User", body), ("user", "Anyone there")])
    ]
    folder = write_tables(spark, str(tmp_path), chats=chats, chat_parts=parts, accounts=[{"client_id": 1}, {"client_id": 2}])
    assert [tuple(r) for r in recurring_questions(Sources.from_folder(spark, folder)).collect()] == [("where is my invoice", 3, 2, 2, 60.0)]
