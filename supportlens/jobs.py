"""Entry points: every job as a function of a Spark session and a source folder.

``source_dir`` holds one Parquet table per source (``chats.parquet``,
``chat_parts.parquet``, ``accounts.parquet``, ``calendar_days.parquet``; for some reports also
``opening_hours.parquet`` and ``survey_answers.parquet``).
Jobs that write (marts, snapshots, views) put their output in the warehouse
folder of :mod:`supportlens.sources.store` -- ``supportlens.warehouse.dir`` or,
without it, a folder inside the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession

from supportlens.operators.chat_facts import chat_level_facts as _chat_level_facts
from supportlens.operators.accounts import (
    exclude_test_accounts as _exclude_test_accounts,
    filter_test_accounts_strict as _filter_strict,
    join_clients as _join_clients,
)
from supportlens.operators.dedupe import distinct_chats
from supportlens.operators.pseudonyms import without_personal_data
from supportlens.plans import (
    agent_scores,
    agents,
    as_written,
    comparison,
    forecast,
    kpis,
    messages,
    patterns,
    quality,
    ratings,
    reports,
    service_hours,
    staffing,
    surveys,
)
from supportlens.sources.store import PROD, ProductionRefused, Warehouse
from supportlens.sources.tables import Sources
from supportlens.streaming import kpi_streams, waiting_customers

# Name of the corrected daily mart in every environment's marts layer.
DAILY_KPIS_MART = "fct_daily_kpis"


def _sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources.from_folder(spark, source_dir)


def _warehouse(spark: SparkSession, source_dir: str, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, source_dir, warehouse)


# ---------------------------------------------------------------- sources


def scan_chats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw chats, every row, required columns checked."""
    return _sources(spark, source_dir).chats


def scan_chat_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw messages, every row, required columns checked."""
    return _sources(spark, source_dir).chat_parts


def scan_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client accounts, required columns checked."""
    return _sources(spark, source_dir).accounts


def scan_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The supplied calendar, required columns checked."""
    return _sources(spark, source_dir).calendar_days


# ---------------------------------------------------------------- corrected KPIs


def daily_kpis(
    spark: SparkSession, source_dir: str, env: str = PROD, warehouse: str | None = None
) -> DataFrame:
    """Build the corrected daily KPI mart of ``env`` and return the stored table.

    prod reads the raw tables in ``source_dir``; another environment reads its
    snapshot.  The mart replaces the previous version whole, and becomes
    visible only once completely written.
    """
    store = _warehouse(spark, source_dir, warehouse)
    return store.store_mart(env, DAILY_KPIS_MART, kpis.daily_kpis(store.sources(env)))


def chat_level_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _sources(spark, source_dir)
    return _chat_level_facts(s.chats, s.chat_parts)


def exclude_test_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _sources(spark, source_dir)
    chats = distinct_chats(s.chats.select("conversation_id", "client_id"))
    return _exclude_test_accounts(chats, s.accounts).select("conversation_id", "client_id")


def business_hours_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.business_hours_split(_sources(spark, source_dir))


def first_response_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.first_response_sla(_sources(spark, source_dir))


def handling_and_rating_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.handling_and_rating_averages(_sources(spark, source_dir))


def fill_calendar_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.fill_calendar_gaps(_sources(spark, source_dir))


def weekly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.weekly_kpis(_sources(spark, source_dir))


def monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.monthly_kpis(_sources(spark, source_dir))


def agent_daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.agent_daily_kpis(_sources(spark, source_dir))


def client_monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.client_monthly_kpis(_sources(spark, source_dir))


def daily_kpis_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.daily_kpis_by_channel(_sources(spark, source_dir))


def monthly_kpis_by_plan_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.monthly_kpis_by_plan_tier(_sources(spark, source_dir))


def sla_by_office_hours_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.sla_by_office_hours_flag(_sources(spark, source_dir))


def channel_hours_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.channel_hours_cube(_sources(spark, source_dir))


def kpi_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_rollup(_sources(spark, source_dir))


def kpi_variant_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """As-written and corrected daily KPIs side by side, with a differs flag."""
    return comparison.kpi_variant_comparison(_sources(spark, source_dir))


# ---------------------------------------------------------------- environments


def snapshot_sources(
    spark: SparkSession, source_dir: str, env: str = "dev", warehouse: str | None = None
) -> DataFrame:
    """Replace ``env``'s snapshot with copies of the four raw tables; prod is refused."""
    return _warehouse(spark, source_dir, warehouse).refresh_snapshot(env)


def snapshot_without_personal_data(
    spark: SparkSession, source_dir: str, env: str = "dev", secret: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Replace ``env``'s snapshot with copies that give the same KPIs but hold no names, no free
    text and only pseudonyms of contacts and agents; returns the copy of chats.

    Copies made with one ``secret`` have the same pseudonyms.  Without one, a new secret is
    drawn and forgotten, so nobody can trace them back.
    """
    store = _warehouse(spark, source_dir, warehouse)
    secret = secret or secrets.token_hex(32)
    store.refresh_snapshot(env, change=lambda copy: without_personal_data(copy, secret))
    return store.read_source(env, "chats")


def staging_views(
    spark: SparkSession, source_dir: str, env: str = PROD, warehouse: str | None = None
) -> DataFrame:
    """Publish ``stg_*`` views of the four sources in ``env``'s staging layer."""
    return _warehouse(spark, source_dir, warehouse).publish_staging_views(env)


def scan_by_environment(
    spark: SparkSession,
    source_dir: str,
    env: str = PROD,
    source: str = "chats",
    warehouse: str | None = None,
) -> DataFrame:
    """A source as ``env`` reads it: raw in prod, the latest snapshot elsewhere."""
    return _warehouse(spark, source_dir, warehouse).read_source(env, source)


def dev_refresh_and_build(
    spark: SparkSession, source_dir: str, env: str = "dev", warehouse: str | None = None
) -> DataFrame:
    """The development run: refresh the snapshot, publish staging views over it,
    build the corrected mart from those views; returns the stored mart."""
    if env == PROD:
        raise ProductionRefused("the development run never writes to prod")
    store = _warehouse(spark, source_dir, warehouse)
    store.refresh_snapshot(env)
    store.publish_staging_views(env)
    return store.store_mart(env, DAILY_KPIS_MART, kpis.daily_kpis(store.staging_sources(env)))


# ---------------------------------------------------------------- the original model


def daily_kpis_as_written(
    spark: SparkSession, source_dir: str, env: str = PROD, warehouse: str | None = None
) -> DataFrame:
    """Build the original model's mart of ``env``, replacing the previous one, and return the stored table."""
    store = _warehouse(spark, source_dir, warehouse)
    return store.store_mart(env, "daily_kpis_as_written", as_written.daily_kpis_as_written(store.sources(env)))


def daily_chat_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _sources(spark, source_dir)
    return as_written.daily_chat_aggregate(s.chats, s.chat_parts, s.accounts)


def enriched_chat_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _sources(spark, source_dir)
    return as_written.enriched_chat_parts(s.chats, s.chat_parts)


def join_chats_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _sources(spark, source_dir)
    return as_written.join_chats_parts(s.chats, s.chat_parts)


def join_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _sources(spark, source_dir)
    return _join_clients(s.chats.select("conversation_id", "client_id"), s.accounts).select(
        "conversation_id", "client_id", "is_test_account"
    )


def filter_test_accounts_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _sources(spark, source_dir)
    joined = _join_clients(s.chats.select("conversation_id", "client_id"), s.accounts)
    return _filter_strict(joined).select("conversation_id", "client_id")


def join_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _sources(spark, source_dir)
    return as_written.join_calendar_counts(s.chats, s.calendar_days)


def flag_first_part_global(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _sources(spark, source_dir)
    return as_written.flag_first_part_global(s.chats, s.chat_parts)


def flag_last_part_global(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _sources(spark, source_dir)
    return as_written.flag_last_part_global(s.chats, s.chat_parts)


def flag_first_last_part_per_chat(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _sources(spark, source_dir)
    return as_written.flag_first_last_part_per_chat(s.chats, s.chat_parts)


# ---------------------------------------------------------------- reports


def hourly_volume_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.hourly_volume_heatmap(_sources(spark, source_dir))


def first_reply_time_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.first_reply_time_histogram(_sources(spark, source_dir))


def exact_reply_time_percentiles_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.exact_reply_time_percentiles_daily(_sources(spark, source_dir))


def approx_reply_time_percentiles_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_reply_time_percentiles_daily(_sources(spark, source_dir))


def approx_distinct_contacts_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_distinct_contacts_daily(_sources(spark, source_dir))


def approx_agent_handling_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_agent_handling_percentiles(_sources(spark, source_dir))


def rolling_reachability(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rolling_reachability(_sources(spark, source_dir))


def week_over_week_volume_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.week_over_week_volume_change(_sources(spark, source_dir))


def top_agents_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_agents_monthly(_sources(spark, source_dir))


def repeat_contact_rate_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.repeat_contact_rate_daily(_sources(spark, source_dir))


def new_vs_returning_contacts_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.new_vs_returning_contacts_daily(_sources(spark, source_dir))


def reopened_chats_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.reopened_chats_daily(_sources(spark, source_dir))


def first_close_backlog_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.first_close_backlog_daily(_sources(spark, source_dir))


def agent_backlog_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per agent and calendar day: open, not yet first-closed real chats."""
    return reports.agent_backlog_daily(_sources(spark, source_dir))


def reply_time_by_hour_of_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC creation hour and office-hours group: first-response share and median reply."""
    return reports.reply_time_by_hour_of_day(_sources(spark, source_dir))


def rating_by_first_reply_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per first-reply-time bucket and channel: real chats, rated chats and mean rating."""
    return reports.rating_by_first_reply_bucket(_sources(spark, source_dir))


def tag_reply_time_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per creation month and folded tag: real chats, first-response share, mean handling time."""
    return reports.tag_reply_time_monthly(_sources(spark, source_dir))


def conversation_message_gaps_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per creation day: median and 90th percentile of each real chat's longest silence."""
    return reports.conversation_message_gaps_daily(_sources(spark, source_dir))


def tag_counts_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.tag_counts_monthly(_sources(spark, source_dir))


def test_account_activity_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.test_account_activity_daily(_sources(spark, source_dir))


def status_label_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.status_label_counts(_sources(spark, source_dir))


def opening_hours_kpis_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return service_hours.opening_hours_kpis_monthly(_sources(spark, source_dir))


def survey_score_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return surveys.survey_score_drivers(_sources(spark, source_dir))


def agent_score_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return agent_scores.agent_score_comparison(_sources(spark, source_dir))


def agent_handovers(spark: SparkSession, source_dir: str) -> DataFrame:
    return agents.agent_handovers(_sources(spark, source_dir))


def agent_response_times_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return messages.agent_response_times_monthly(_sources(spark, source_dir))


def chat_transcripts(spark: SparkSession, source_dir: str) -> DataFrame:
    return messages.chat_transcripts(_sources(spark, source_dir))


def recurring_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    return messages.recurring_questions(_sources(spark, source_dir))


def agents_needed_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return staffing.agents_needed_by_hour(_sources(spark, source_dir))


def handling_time_by_message_count_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.handling_time_by_message_count_bucket(_sources(spark, source_dir))


def agent_peak_open_chats_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return agents.agent_peak_open_chats_daily(_sources(spark, source_dir))


def client_reachability_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return patterns.client_reachability_streaks(_sources(spark, source_dir))


def daily_volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return patterns.daily_volume_anomalies(_sources(spark, source_dir))


def first_close_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    return patterns.first_close_survival(_sources(spark, source_dir))


# ---------------------------------------------------------------- data quality


def dedupe_chats(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dedupe_chats(_sources(spark, source_dir))


def dedupe_chat_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dedupe_chat_parts(_sources(spark, source_dir))


def chats_with_unknown_client(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.chats_with_unknown_client(_sources(spark, source_dir))


def chats_without_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.chats_without_parts(_sources(spark, source_dir))


def orphan_chat_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_chat_parts(_sources(spark, source_dir))


def multiple_first_reply_chats(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.multiple_first_reply_chats(_sources(spark, source_dir))


def negative_duration_chats(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.negative_duration_chats(_sources(spark, source_dir))


def hot_conversations_top(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.hot_conversations_top(_sources(spark, source_dir))


def chat_part_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.chat_part_type_counts(_sources(spark, source_dir))


def longest_idle_gap_per_chat(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.longest_idle_gap_per_chat(_sources(spark, source_dir))


def source_anomaly_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.source_anomaly_report(_sources(spark, source_dir))


# ---------------------------------------------------------------- incremental and streaming
#
# Here ``chats.parquet`` and ``chat_parts.parquet`` under ``source_dir`` are
# landing folders that grow by appended batch files; accounts and the calendar
# are read whole.  Each job keeps its state and stream checkpoint in the
# environment's warehouse folder (or ``state_dir``) and returns its result
# once every file that has arrived is processed.


def _stream_dir(store: Warehouse, env: str, job: str) -> str:
    """Folder of the state that belongs to one job reading one set of inputs."""
    inputs = hashlib.sha256(store.raw_dir.encode()).hexdigest()[:16]
    return f"{store.env_root(env)}/streams/{job}/{inputs}"


def _stream_job(
    spark: SparkSession,
    source_dir: str,
    job: str,
    result: str,
    env: str,
    warehouse: str | None,
    state_dir: str | None,
    max_files_per_trigger: int | None,
) -> DataFrame:
    store = _warehouse(spark, source_dir, warehouse)
    paths = store.source_paths(env)
    state_dir = state_dir or _stream_dir(store, env, job)
    return kpi_streams.run_until_caught_up(
        spark,
        paths["chats"],
        paths["chat_parts"],
        paths["accounts"],
        paths["calendar_days"],
        state_dir,
        result,
        max_files_per_trigger,
    )


def daily_kpis_incremental(
    spark: SparkSession,
    source_dir: str,
    env: str = PROD,
    warehouse: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Merge the days touched by newly arrived chats and parts into the stored mart."""
    return _stream_job(spark, source_dir, "daily_kpis_incremental", "daily_kpis", env, warehouse, state_dir, None)


def daily_kpis_streaming(
    spark: SparkSession,
    source_dir: str,
    env: str = PROD,
    warehouse: str | None = None,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The corrected daily mart kept current from chat and part streams."""
    return _stream_job(
        spark, source_dir, "daily_kpis_streaming", "daily_kpis", env, warehouse, state_dir, max_files_per_trigger
    )


def daily_chat_volume_streaming(
    spark: SparkSession,
    source_dir: str,
    env: str = PROD,
    warehouse: str | None = None,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running real-chat counts per creation day from the chat stream."""
    return _stream_job(
        spark, source_dir, "daily_chat_volume_streaming", "daily_chat_volume", env, warehouse, state_dir, max_files_per_trigger
    )


def first_response_sla_streaming(
    spark: SparkSession,
    source_dir: str,
    env: str = PROD,
    warehouse: str | None = None,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running first-response figures per creation day from chat and part streams."""
    return _stream_job(
        spark, source_dir, "first_response_sla_streaming", "first_response_sla", env, warehouse, state_dir, max_files_per_trigger
    )


def sla_breach_alerts_streaming(
    spark: SparkSession,
    source_dir: str,
    env: str = PROD,
    warehouse: str | None = None,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Real chats that missed a first reply within 60 s, kept current from the streams."""
    return _stream_job(
        spark, source_dir, "sla_breach_alerts_streaming", "sla_breach_alerts", env, warehouse, state_dir, max_files_per_trigger
    )


def waiting_customers_streaming(
    spark: SparkSession,
    source_dir: str,
    env: str = PROD,
    warehouse: str | None = None,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Real chats in which a customer waits for an answer, kept current from the streams."""
    store = _warehouse(spark, source_dir, warehouse)
    paths = store.source_paths(env)
    state_dir = state_dir or _stream_dir(store, env, "waiting_customers_streaming")
    return waiting_customers.waiting_customers(
        spark, paths["chats"], paths["chat_parts"], paths["accounts"], state_dir, max_files_per_trigger
    )


# ---------------------------------------------------------------- models


def daily_volume_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast real-chat volume per future calendar day, inside and outside office hours."""
    return forecast.forecast_daily_volume(_sources(spark, source_dir))


def rating_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted rating of every unrated real chat, learned from rated chats."""
    return ratings.predict_ratings(_sources(spark, source_dir))
