"""Handovers, streaks, anomalies, survival and survey drivers on hand-made rows.

All chats, messages and scores are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from supportlens import jobs
from supportlens.plans.agents import agent_handovers, agent_peak_open_chats_daily
from supportlens.sources.tables import Sources
from table_writer import write_tables

START = dt.datetime(2024, 1, 1)


def _at(**delta) -> dt.datetime:
    return START + dt.timedelta(**delta)


@pytest.mark.parametrize("slice_seconds", [1, 60, 10**9])
def test_handovers_of_a_busy_chat(spark, tmp_path, slice_seconds):
    """The count does not depend on how finely a chat's messages are dealt out."""
    rng = random.Random(5)
    parts = [
        {
            "conversation_part_id": k, "conversation_id": 1 if k < 300 else k % 7, "created_at_utc": _at(seconds=rng.randrange(400)),
            "author_type": rng.choice(["admin", " Admin", "user", None]), "author_id": rng.choice([1, 2, 3, None]),
        }
        for k in range(400)
    ]
    chats = [{"conversation_id": c, "client_id": 1 + c // 6, "created_at_utc": START} for c in range(7)]
    folder = write_tables(
        spark, str(tmp_path), chats=chats, chat_parts=parts + parts[:50], accounts=[{"client_id": 1}, {"client_id": 2, "is_test_account": True}]
    )
    want: dict = {}
    for chat in range(6):
        own = [p for p in parts if p["conversation_id"] == chat and p["author_id"] and (p["author_type"] or "").strip().lower() == "admin"]
        own.sort(key=lambda p: (p["created_at_utc"], p["conversation_part_id"]))
        for a, b in zip(own, own[1:]):
            if a["author_id"] != b["author_id"]:
                gaps, seen = want.setdefault((a["author_id"], b["author_id"]), ([], set()))
                gaps.append((b["created_at_utc"] - a["created_at_utc"]).total_seconds())
                seen.add(chat)
    want = {k: (len(gaps), len(seen), pytest.approx(sum(gaps) / len(gaps))) for k, (gaps, seen) in want.items()}
    got = {(r[0], r[1]): tuple(r[2:]) for r in agent_handovers(Sources.from_folder(spark, folder), slice_seconds).collect()}
    assert got == want and len(got) == 6


def test_peak_of_chats_that_touch_and_overlap(spark, tmp_path):
    spans = [  # agent, opened, closed: hours after 1 January
        (7, -30, 26), (7, 5, 8), (7, 8, 9), (7, 8.5, 10), (7, 40, 40), (7, 50, None), (None, 3, 4), (None, 3.5, 4),
    ]
    chats = [
        {
            "conversation_id": k, "client_id": 1, "agent_assignee_id": agent, "created_at_utc": _at(hours=a),
            "first_closed_at_utc": None if b is None else _at(hours=b),
        }
        for k, (agent, a, b) in enumerate(spans)
    ]
    days = [{"date_day": _at(days=k).date()} for k in (0, 1, 2, 4)]
    folder = write_tables(spark, str(tmp_path), chats=chats, accounts=[{"client_id": 1}], calendar_days=days)
    for slice_seconds in (60, 3600, 86_400):
        rows = agent_peak_open_chats_daily(Sources.from_folder(spark, folder), slice_seconds).collect()
        assert {(r[0].day, r[1]): (r[2], r[3]) for r in rows} == {
            (1, 7): (3, _at(hours=8.5)),
            (2, 7): (1, _at(days=1)),
            (3, 7): (1, _at(hours=50)),
            (5, 7): (1, _at(days=4)),
            (1, None): (2, _at(hours=3.5)),
        }


def test_streaks_by_hand(spark, tmp_path):
    """Client 1 is at exactly the target on day 3, client 2 has two runs of two days."""
    days = {1: {1: (0, 1), 2: (1, 2), 3: (4, 5), 4: (0, 2)}, 2: {5: (0, 1), 6: (0, 1), 8: (3, 4), 9: (0, 1)}, 3: {1: (2, 2)}}
    chats, parts = [], []
    for client, own in days.items():
        for day, (answered, total) in own.items():
            for k in range(total):
                chat, created = len(chats), _at(days=day - 1, hours=23, minutes=59)
                chats.append({"conversation_id": chat, "client_id": client, "created_at_utc": created})
                reply = created + dt.timedelta(seconds=60 if k < answered else 61)
                parts.append({"conversation_part_id": chat, "conversation_id": chat, "created_at_utc": reply, "is_first_agent_reply": True})
    folder = write_tables(spark, str(tmp_path), chats=chats, chat_parts=parts, accounts=[{"client_id": c} for c in days])
    got = {r[0]: (r[1], r[2].day, r[3].day) for r in jobs.client_reachability_streaks(spark, folder).collect()}
    assert got == {1: (2, 1, 2), 2: (2, 5, 6)}


def test_outage_and_flood(spark, tmp_path):
    """Ten chats every Monday, then none, then thirty; the calendar starts with the first of them."""
    volumes = [10] * 8 + [0, 30, 22]
    chats = [
        {"conversation_id": 100 * week + k, "client_id": 1, "created_at_utc": _at(weeks=week, hours=k % 24), "source_channel": "mail"}
        for week, n in enumerate(volumes)
        for k in range(n)
    ]
    days = [{"date_day": _at(days=k).date()} for k in range(7 * len(volumes))]
    folder = write_tables(spark, str(tmp_path), chats=chats, accounts=[{"client_id": 1}], calendar_days=days)
    got = {r[0]: tuple(r[1:]) for r in jobs.daily_volume_anomalies(spark, folder).collect()}
    assert len(got) == len(days)
    assert got[_at(weeks=7).date()] == ("mail", 10, None, None, None)
    assert got[_at(weeks=8).date()] == ("mail", 0, 10.0, 0.0, False)  # 10 is not more than 4 times the root of 10
    assert got[_at(weeks=9).date()] == ("mail", 30, 10.0, 0.0, True)
    assert got[_at(weeks=10).date()] == ("mail", 22, 10.0, 0.0, False)
    assert got[_at(weeks=10, days=1).date()] == ("mail", 0, 0.0, 0.0, False)


def test_survival_counts_open_chats(spark, tmp_path):
    closes = [5, 5, None, 8, 20, -3]
    chats = [
        {
            "conversation_id": k, "client_id": 1, "created_at_utc": _at(seconds=0 if k != 2 else 13), "updated_at_utc": _at(seconds=20),
            "first_closed_at_utc": None if c is None else _at(seconds=c),
        }
        for k, c in enumerate(closes)
    ]
    folder = write_tables(spark, str(tmp_path), chats=chats, accounts=[{"client_id": 1}])
    got = sorted(tuple(r[1:]) for r in jobs.first_close_survival(spark, folder).collect())
    # The open chat was seen for 7 seconds: at risk until then, never closed.
    want = [(0, 6, 1, 5 / 6), (5, 5, 2, 1 / 2), (8, 2, 1, 1 / 4), (20, 1, 1, 0.0)]
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want])


def _surveyed(spark, folder, facts):
    """facts: (reply seconds, outside, reopened, handling seconds, score) for each chat."""
    chats, parts, answers = [], [], []
    for k, (reply, outside, reopened, handling, score) in enumerate(facts):
        last = _at(seconds=handling)
        first = last - dt.timedelta(seconds=1) if reopened else last
        chats.append(
            {
                "conversation_id": k, "client_id": 1, "created_at_utc": START, "first_closed_at_utc": first, "last_closed_at_utc": last,
                "was_conversation_outside_office_hours": outside,
            }
        )
        parts.append({"conversation_part_id": k, "conversation_id": k, "created_at_utc": _at(seconds=reply), "is_first_agent_reply": True})
        answers.append({"survey_id": 3 * k + 1, "conversation_id": k, "answered_at_utc": START, "score": 10 - score})
        answers.append({"survey_id": 3 * k + 2, "conversation_id": k, "answered_at_utc": START, "score": score})
        answers.append({"survey_id": 3 * k, "conversation_id": k, "answered_at_utc": _at(days=9), "score": None})
    return write_tables(spark, folder, chats=chats, chat_parts=parts, survey_answers=answers, accounts=[{"client_id": 1}])


def test_drivers_equal_a_least_squares_fit(spark, tmp_path):
    rng = random.Random(3)
    facts = [
        (rng.choice([5, 60, 61, 900]), rng.choice([True, False, None]), rng.random() < 0.3, rng.randrange(10**7), rng.randrange(11))
        for _ in range(80)
    ]
    got = {r[0]: tuple(r[1:]) for r in jobs.survey_score_drivers(spark, _surveyed(spark, str(tmp_path), facts)).collect()}
    x = np.array([[1, reply <= 60, outside is True, reopened, handling / 3600] for reply, outside, reopened, handling, _ in facts], float)
    y = np.array([f[-1] for f in facts], float)
    effects, residual, *_ = np.linalg.lstsq(x, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * residual[0] / (len(y) - 5))
    names = ["intercept", "answered_in_time", "outside_office_hours", "reopened", "handling_hours"]
    assert set(got) == set(names)
    for name, effect, error in zip(names, effects, errors):
        assert got[name] == (pytest.approx(effect, rel=1e-7), pytest.approx(error, rel=1e-7), 80)


def test_drivers_without_a_unique_fit(spark, tmp_path):
    few = [(5, True, False, 10, 3), (90, False, True, 30, 4), (5, False, True, 50, 5), (90, True, True, 90, 6), (5, True, True, 70, 2)]
    same = [(5 if outside else 90, outside, k % 3 == 0, 100 * k * k, k % 11) for k in range(20) for outside in (True, False)]
    for name, facts in (("few", few), ("same", same), ("none", [])):
        rows = jobs.survey_score_drivers(spark, _surveyed(spark, str(tmp_path / name), facts)).collect()
        assert len(rows) == 5 and all(tuple(r[1:]) == (None, None, len(facts)) for r in rows)


def test_perfect_fit_has_no_error(spark, tmp_path):
    facts = [(5 if k % 2 else 90, k % 3 == 0, k % 5 == 0, 3600 * k, k % 2 + 2 * (k % 3 == 0)) for k in range(11)]
    got = {r[0]: r for r in jobs.survey_score_drivers(spark, _surveyed(spark, str(tmp_path), facts)).collect()}
    assert got["answered_in_time"]["effect"] == 1 and got["outside_office_hours"]["effect"] == 2
    assert all(math.isclose(r["std_error"], 0) for r in got.values())
