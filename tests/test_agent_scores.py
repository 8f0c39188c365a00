"""Agents' scores against a dense least-squares fit.  All chats and scores are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from supportlens import jobs
from table_writer import write_tables

START = dt.datetime(2024, 1, 1)


def _compared(spark, folder, chats):
    """chats: (agent, client, score); returns the job's rows by agent."""
    rows = [{"conversation_id": k, "client_id": c, "agent_assignee_id": a, "created_at_utc": START} for k, (a, c, _) in enumerate(chats)]
    answers = [{"survey_id": k, "conversation_id": k, "answered_at_utc": START, "score": s} for k, (_, _, s) in enumerate(chats)]
    accounts = [{"client_id": c, "is_test_account": True if c == 99 else None} for c in {c for _, c, _ in chats}]
    folder = write_tables(spark, str(folder), chats=rows + rows[:3], survey_answers=answers, accounts=accounts)
    return {r.agent_id: r for r in jobs.agent_score_comparison(spark, folder).collect()}


def _fit(chats, members):
    """Effects of the agents in one linked group, by a dense fit."""
    own = [c for c in chats if c[0] in members]
    clients = sorted({c for _, c, _ in own})
    x = np.zeros((len(own), len(members) + len(clients)))
    for row, (agent, client, _) in zip(x, own, strict=True):
        row[members.index(agent)] = row[len(members) + clients.index(client)] = 1
    effects = np.linalg.lstsq(x, np.array([s for *_, s in own], float), rcond=None)[0][: len(members)]
    counts = [sum(a == m for a, _, _ in own) for m in members]
    return dict(zip(members, effects - np.average(effects, weights=counts), strict=True))


def test_groups_equal_a_dense_fit(spark, tmp_path):
    rng = random.Random(8)
    chats = [(rng.randrange(1, 8), rng.randrange(20), rng.randrange(11)) for _ in range(150)]
    # A chain in which each agent shares one client with the next.
    chats += [(a, 30 + a - k, rng.randrange(11)) for a in range(20, 32) for k in (0, 1) for _ in range(1 + a % 3)]
    alone = [(50, 80, 3), (50, 81, 8)]
    ignored = [(None, 1, 0), (1, 99, 0), (77, 99, 0), (1, 1, None)]
    got = _compared(spark, tmp_path, chats + alone + ignored)
    want = _fit(chats, list(range(1, 8))) | _fit(chats, list(range(20, 32)))
    assert set(got) == {*want, 50}
    assert {a: r.effect for a, r in got.items() if a != 50} == pytest.approx(want, abs=1e-6)
    assert {a: r.group_id for a, r in got.items()} == {a: 1 if a < 8 else 20 if a < 50 else 50 for a in got}
    assert (got[50].chat_count, got[50].avg_score, got[50].effect) == (2, 5.5, None)


def test_a_strict_client_blames_nobody(spark, tmp_path):
    chats = [(a, c, 5 + (a == 1) - 4 * (c == 7)) for a in (1, 2) for c in (6, 7) for _ in range(1 + 3 * (a == 1 and c == 7))]
    got = _compared(spark, tmp_path, chats)
    assert got[1].avg_score < got[2].avg_score
    assert got[1].effect - got[2].effect == pytest.approx(1)


def test_no_scored_chats(spark, tmp_path):
    assert _compared(spark, tmp_path, []) == {}
