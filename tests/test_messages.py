"""Transcripts, waits and snapshots without personal data, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from supportlens import jobs
from supportlens.operators.pseudonyms import pseudonym
from supportlens.plans.messages import agent_response_times_monthly, chat_transcripts
from supportlens.sources.store import ProductionRefused, Warehouse
from supportlens.sources.tables import Sources
from table_writer import write_tables

START = dt.datetime(2024, 3, 31, 23, 59, 50, 999999)


def _folder(spark, tmp_path, messages):
    """One real chat; each message is (seconds after the start, author, author's id, body)."""
    parts = [
        {
            "conversation_part_id": 100 - k, "conversation_id": 1, "created_at_utc": START + dt.timedelta(seconds=s),
            "part_type": " Comment", "author_type": author, "author_id": person, "body": body,
        }
        for k, (s, author, person, body) in enumerate(messages)
    ]
    chats = [{"conversation_id": 1, "client_id": 1, "created_at_utc": START}]
    return write_tables(spark, str(tmp_path), chats=chats, chat_parts=parts + parts[:2], accounts=[{"client_id": 1}])


@pytest.mark.parametrize("slice_seconds", [1, 7, 10**9])
def test_waits_begin_with_the_first_unanswered_message(spark, tmp_path, slice_seconds):
    messages = [(0, "admin", 5, ""), (3, "user", 9, ""), (8, "USER ", 9, ""), (20, "admin", 5, ""), (21, "admin", 6, ""), (30, "user", 9, ""), (90, "admin", 6, ""), (95, "user", 9, "")]
    got = agent_response_times_monthly(Sources.from_folder(spark, _folder(spark, tmp_path, messages)), slice_seconds)
    march, april = dt.date(2024, 3, 1), dt.date(2024, 4, 1)
    assert sorted(map(tuple, got.collect())) == [(march, 5, 1, 17, 17), (april, 6, 1, 60, 60)]


def test_transcript_pages_of_a_busy_chat(spark, tmp_path):
    messages = [(0, "user", 9, " Hello\nthere "), (0, None, 9, ""), (1, "bot", 1, None), (70, "admin", 5, "Hi"), (71, "user", 9, "é")]
    pages = chat_transcripts(Sources.from_folder(spark, _folder(spark, tmp_path, messages)), page_messages=3, slice_seconds=1)
    assert sorted(map(tuple, pages.collect())) == [
        (1, 1, 3, START, "2024-03-31 23:59:50 unknown: \n2024-03-31 23:59:50 user:  Hello\nthere \n2024-04-01 00:01:00 admin: Hi"),
        (1, 2, 1, START + dt.timedelta(seconds=71), "2024-04-01 00:01:01 user: é"),
    ]


def test_pseudonyms_are_unique_and_depend_on_the_secret(spark):
    edges = [0, -1, 1, 2**63 - 1, -(2**63), 2**32, None]
    ids = spark.range(20000).union(spark.createDataFrame([(i,) for i in edges], "id bigint")).distinct()
    row = ids.select("id", pseudonym("id", "a").alias("a"), pseudonym("id", "b").alias("b")).agg(
        F.count_distinct("id"), F.count_distinct("a"), F.count_distinct("b"), F.count_if(F.col("a") == F.col("b")), F.count_if(F.expr("a = id")), F.count_if(F.expr("a is null"))
    ).first()
    assert tuple(row) == (20004, 20004, 20004, 0, 0, 1)


def test_snapshot_without_personal_data_keeps_the_kpis(spark, odd, scratch):
    with pytest.raises(ProductionRefused):
        jobs.snapshot_without_personal_data(spark, odd, "prod", "s", scratch)
    chats = jobs.snapshot_without_personal_data(spark, odd, "dev", "s", scratch)
    sources = Warehouse(spark, odd, scratch).sources("dev")
    raw = Sources.from_folder(spark, odd)
    assert chats.columns == raw.chats.columns and chats.count() == raw.chats.count()
    assert chats.filter("rating_remark is not null").isEmpty() and sources.chat_parts.filter("body is not null").isEmpty()
    assert sources.accounts.filter("account_name is not null").isEmpty()
    # Agents in chats and in messages share one mapping.
    agents = chats.select("agent_assignee_id").distinct()
    known = raw.chats.select(pseudonym("agent_assignee_id", "s").alias("agent_assignee_id")).distinct()
    assert agents.exceptAll(known).isEmpty() and known.exceptAll(agents).isEmpty()
    own = spark.read.parquet(f"{odd}/chat_parts.parquet").select("conversation_part_id", pseudonym("author_id", "s").alias("author_id"))
    assert own.exceptAll(sources.chat_parts.select("conversation_part_id", "author_id")).isEmpty()
    copied = Warehouse(spark, odd, scratch).snapshot_paths("dev")["chats"].rsplit("/", 1)[0]
    folder = f"{scratch}/as-raw"
    for name in ("chats", "chat_parts", "accounts", "calendar_days"):
        spark.read.parquet(f"{copied}/src_{name}").write.parquet(f"{folder}/{name}.parquet")
    kpis = [sorted(map(tuple, jobs.daily_kpis(spark, f, warehouse=f"{scratch}/{k}").collect())) for k, f in enumerate((odd, folder))]
    assert kpis[0] == kpis[1]
