"""The corrected daily KPIs on the hand-made edge fixture, against values worked out by hand.

01-01 holds chats 1, 2 and 3: chat 1 answered after exactly 60 s (counts),
chat 2 answered 60.2 s after creation but 61 s apart by whole seconds (misses),
chat 3 belongs to a client with a NULL test flag (real) and has two tied
parts.  01-02 only has a test account's chat, so it is an empty day.  01-03
holds chat 5 (NULL office-hours flag, closed after midnight, no flagged reply)
and chat 6 (no parts).  01-04 has no chats.  Chat 7's client is unknown, chat 8
falls outside the calendar and part 99 has no chat.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from edge_fixture import write_edge_tables
from supportlens import jobs


def _rows(df):
    return {r["date_day"]: tuple(r)[1:] for r in df.collect()}


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    return write_edge_tables(spark, str(tmp_path_factory.mktemp("edge")))


def test_daily_kpis_edges(spark, edge_dir):
    got = _rows(jobs.daily_kpis(spark, edge_dir))
    assert got == {
        dt.date(2024, 1, 1): (3, 1, 2, pytest.approx(2 / 3), 750.0, 4.0),
        dt.date(2024, 1, 2): (0, 0, 0, 0.0, 0.0, 0.0),
        dt.date(2024, 1, 3): (2, 0, 2, 0.0, 600.0, 4.0),
        dt.date(2024, 1, 4): (0, 0, 0, 0.0, 0.0, 0.0),
    }


def test_daily_kpis_schema(spark, edge_dir):
    df = jobs.daily_kpis(spark, edge_dir)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("date_day", "date"),
        ("chat_count", "bigint"),
        ("chats_outside_business_hours_count", "bigint"),
        ("chats_inside_business_hours_count", "bigint"),
        ("chat_reachability", "double"),
        ("chat_avg_handling_time_seconds", "double"),
        ("chat_avg_rating", "double"),
    ]


def test_test_flag_of_main_client(spark, tmp_path):
    folder = write_edge_tables(spark, str(tmp_path / "flagged"), client_1_flag=True)
    got = _rows(jobs.daily_kpis(spark, folder))
    assert got[dt.date(2024, 1, 1)] == (1, 0, 1, 1.0, 300.0, 3.0)
    assert got[dt.date(2024, 1, 3)] == (0, 0, 0, 0.0, 0.0, 0.0)


def test_null_flag_of_main_client_counts_as_real(spark, tmp_path, edge_dir):
    folder = write_edge_tables(spark, str(tmp_path / "null-flag"), client_1_flag=None)
    assert _rows(jobs.daily_kpis(spark, folder)) == _rows(jobs.daily_kpis(spark, edge_dir))


def test_rerun_replaces_mart_whole(spark, edge_dir):
    first = _rows(jobs.daily_kpis(spark, edge_dir))
    second = jobs.daily_kpis(spark, edge_dir)
    assert _rows(second) == first
    assert second.count() == 4
    assert os.path.isdir(edge_dir)
