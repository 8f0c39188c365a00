"""Jobs whose result SQL cannot state exactly.

Approximate percentiles and distinct counts are checked against the exact
values, brute-forced in DuckDB, with the promised tolerance.  Snapshots,
staging views and the development run are checked as exact round trips of the
raw tables.  The forecast is backtested on days that did happen and the rating
model is compared with the mean-rating baseline on held-out chats.
"""

from __future__ import annotations

import datetime
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from edge_fixture import schema_of
from oracle import duckdb_rows, normalised
from supportlens import jobs
from supportlens.plans import forecast, ratings
from supportlens.sources.store import ProductionRefused
from supportlens.sources.tables import Sources

# Seconds from creation to the earliest flagged reply, per answered real chat.
REPLY_SECONDS = """
with real_chats as (
    select distinct conversation_id, created_at_utc from chats
    where client_id in (select client_id from accounts where is_test_account is distinct from true)
),
replies as (select conversation_id, min(created_at_utc) as t from chat_parts where is_first_agent_reply group by 1)
select cast(r.created_at_utc as date), date_diff('second', r.created_at_utc, p.t)
from real_chats r join replies p using (conversation_id)
"""

# Seconds from creation to last close, per closed real chat with an agent.
HANDLING_SECONDS = """
select agent_assignee_id, date_diff('second', created_at_utc, last_closed_at_utc)
from (select distinct conversation_id, agent_assignee_id, created_at_utc, last_closed_at_utc from chats
      where client_id in (select client_id from accounts where is_test_account is distinct from true))
where agent_assignee_id is not null and last_closed_at_utc is not null
"""

# Real chats and distinct contacts per creation day.
CONTACTS = """
select cast(created_at_utc as date), count(*), count(distinct author_contact_id)
from (select distinct conversation_id, author_contact_id, created_at_utc from chats
      where client_id in (select client_id from accounts where is_test_account is distinct from true))
group by 1
"""


def _groups(folder: str, sql: str) -> dict:
    out = defaultdict(list)
    for key, value in duckdb_rows(folder, sql)[1]:
        out[key].append(value)
    return {k: sorted(v) for k, v in out.items()}


def _rank_ok(values: list[int], got: int, q: float) -> bool:
    """``got`` sits at a rank within 1% of N (at least one) of the exact rank ceil(qN)."""
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1.0, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_reply_time_percentiles(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact = _groups(folder, REPLY_SECONDS)
    rows = jobs.approx_reply_time_percentiles_daily(spark, folder).collect()
    assert {r.date_day for r in rows} == set(exact)
    for r in rows:
        values = exact[r.date_day]
        assert r.answered_count == len(values)
        assert _rank_ok(values, r.p50_seconds, 0.5)
        assert _rank_ok(values, r.p90_seconds, 0.9)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_agent_handling_percentiles(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact = _groups(folder, HANDLING_SECONDS)
    rows = jobs.approx_agent_handling_percentiles(spark, folder).collect()
    assert {r.agent_assignee_id for r in rows} == set(exact)
    for r in rows:
        values = exact[r.agent_assignee_id]
        assert r.closed_chat_count == len(values)
        assert _rank_ok(values, r.p50_seconds, 0.5)
        assert _rank_ok(values, r.p95_seconds, 0.95)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_contacts(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact = {d: (n, c) for d, n, c in duckdb_rows(folder, CONTACTS)[1]}
    rows = jobs.approx_distinct_contacts_daily(spark, folder).collect()
    assert {r.date_day for r in rows} == set(exact)
    for r in rows:
        chats, contacts = exact[r.date_day]
        assert r.chat_count == chats
        assert abs(r.approx_contact_count - contacts) <= 0.05 * contacts


def _table_rows(spark, df):
    return normalised(tuple(r) for r in df.collect())


def test_snapshot_copies_every_row_and_refuses_prod(spark, odd, scratch):
    with pytest.raises(ProductionRefused):
        jobs.snapshot_sources(spark, odd, env="prod", warehouse=scratch)
    report = {r.snapshot_table: (r.source_table, r.row_count) for r in jobs.snapshot_sources(
        spark, odd, env="dev", warehouse=scratch).collect()}
    raw = Sources.from_folder(spark, odd)
    assert report == {
        "src_chats": ("chats", raw.chats.count()),
        "src_chat_parts": ("chat_parts", raw.chat_parts.count()),
        "src_accounts": ("accounts", raw.accounts.count()),
        "src_calendar_days": ("calendar_days", raw.calendar_days.count()),
    }
    copy = jobs.scan_by_environment(spark, odd, env="dev", source="chats", warehouse=scratch)
    assert copy.columns == spark.read.parquet(f"{odd}/chats.parquet").columns
    assert _table_rows(spark, copy) == _table_rows(spark, spark.read.parquet(f"{odd}/chats.parquet"))


def test_scan_without_snapshot_fails(spark, odd, scratch):
    with pytest.raises(Exception):
        jobs.scan_by_environment(spark, odd, env="qa", source="chats", warehouse=scratch).count()


def test_staging_views_are_views_of_the_source(spark, odd, scratch):
    report = {r.view_name: (r.source_table, r.row_count) for r in jobs.staging_views(
        spark, odd, env="prod", warehouse=scratch).collect()}
    raw = Sources.from_folder(spark, odd)
    assert report["stg_chats"] == ("chats", raw.chats.count())
    assert report["stg_chat_parts"] == ("chat_parts", raw.chat_parts.count())
    assert set(report) == {"stg_chats", "stg_chat_parts", "stg_accounts", "stg_calendar_days"}
    again = jobs.staging_views(spark, odd, env="prod", warehouse=scratch).collect()
    assert len(again) == 4


def test_dev_run_equals_prod_mart(spark, odd, scratch):
    with pytest.raises(ProductionRefused):
        jobs.dev_refresh_and_build(spark, odd, env="prod", warehouse=scratch)
    dev = jobs.dev_refresh_and_build(spark, odd, env="dev", warehouse=scratch)
    prod = jobs.daily_kpis(spark, odd, warehouse=scratch)
    assert dev.columns == prod.columns
    assert _table_rows(spark, dev) == _table_rows(spark, prod)


def test_forecast_backtest_beats_weekly_naive(spark, sf001):
    """Trained up to a cutoff, the forecast of the next 28 days is closer to what
    happened than repeating the last week, and most days fall in the 95% band."""
    sources = Sources.from_folder(spark, sf001)
    history = {(r.date_day, r.hours_group): r.chat_count
               for r in forecast.daily_volume_history(sources).collect()}
    last_day = max(d for (d, _), n in history.items() if n > 0)
    cutoff = last_day - datetime.timedelta(days=28)
    rows = forecast.forecast_daily_volume(sources, cutoff=cutoff).filter(
        f"date_day <= date'{last_day.isoformat()}'").collect()
    assert len(rows) == 2 * 28
    model_err = naive_err = 0.0
    inside = 0
    for r in rows:
        actual = history[(r.date_day, r.hours_group)]
        naive = history[(r.date_day - datetime.timedelta(days=7 * (1 + (r.date_day - cutoff).days // 7)),
                         r.hours_group)]
        model_err += abs(r.forecast_chat_count - actual)
        naive_err += abs(naive - actual)
        inside += r.lower_95 <= actual <= r.upper_95
        assert 0 <= r.lower_95 <= r.forecast_chat_count <= r.upper_95
    assert model_err <= naive_err
    assert inside >= 0.8 * len(rows)


def test_forecast_covers_future_calendar_days(spark, sf001):
    out = jobs.daily_volume_forecast(spark, sf001)
    rows = out.collect()
    assert rows, "the calendar reaches past the data"
    assert {r.hours_group for r in rows} == {"inside", "outside"}
    assert all(r.date_day > r.cutoff for r in rows)


def test_rating_model_no_worse_than_mean_on_noise(spark, sf001):
    """The given ratings barely depend on the chat facts; held out, the model
    must then stay within 1% of always predicting the mean."""
    sources = Sources.from_folder(spark, sf001)
    row = ratings.rating_model_evaluation(sources).first()
    assert row.test_chats > 0
    assert row.model_rmse <= 1.01 * row.mean_baseline_rmse


def _signal_tables(spark, folder: str) -> str:
    """Made-up chats whose rating follows the reply time: 5 when answered within
    a minute, 1 when answered after an hour or not at all, with one in ten
    ratings flipped as noise."""
    import random

    rng = random.Random(3)
    start = datetime.datetime(2024, 3, 1)
    chats, parts = [], []
    for cid in range(1, 3001):
        created = start + datetime.timedelta(minutes=7 * cid)
        kind = rng.random()
        fast = kind < 0.5
        if kind < 0.85:
            delay = rng.randint(5, 50) if fast else rng.randint(3600, 7200)
            parts.append((cid, cid, created + datetime.timedelta(seconds=delay),
                          created + datetime.timedelta(seconds=delay), "comment", True))
        rating = 5 if fast else 1
        if rng.random() < 0.1:
            rating = 6 - rating
        if cid % 4 == 0:
            rating = None
        chats.append((cid, 1, cid, 1, created, False, "closed", rating, False, None, None))
    days = sorted({(start + datetime.timedelta(days=i)).date() for i in range(20)})
    tables = {"chats": chats, "chat_parts": parts, "accounts": [(1, False)],
              "calendar_days": [(d,) for d in days]}
    extra = {"chats": ("source_channel", "email"), "chat_parts": ("author_type", "admin")}
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, schema_of(name))
        if name in extra:
            df = df.withColumn(extra[name][0], F.lit(extra[name][1]))
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_rating_model_learns_a_real_signal(spark, tmp_path):
    folder = _signal_tables(spark, str(tmp_path / "signal"))
    row = ratings.rating_model_evaluation(Sources.from_folder(spark, folder)).first()
    assert row.test_chats > 300
    assert row.model_rmse < 0.7 * row.mean_baseline_rmse


def test_rating_prediction_covers_every_unrated_chat(spark, sf001):
    predicted = jobs.rating_prediction(spark, sf001)
    unrated = duckdb_rows(sf001, """
        select count(distinct conversation_id) from chats
        where rating is null
          and client_id in (select client_id from accounts where is_test_account is distinct from true)""")[1][0][0]
    rows = predicted.collect()
    assert len(rows) == unrated
    assert len({r.conversation_id for r in rows}) == unrated
    assert all(1.0 <= r.predicted_rating <= 5.0 for r in rows)
