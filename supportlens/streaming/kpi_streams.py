"""Structured Streaming jobs that keep day-keyed KPIs current.

Chats and parts are read as two file streams in stored order and unioned.
Spark keeps one row of state per conversation -- its chat and its earliest
flagged reply -- and hands each micro-batch's changed conversations to
``foreachBatch``, which folds them into a :class:`ChatState`; this recomputes
only the creation days the batch changed.  A re-delivered chat or a later
reply leaves the state as it is, whenever it arrives.

The stream's checkpoint records which files each batch read and the state
before it, and a batch already committed is skipped, so a restart after a stop
neither loses nor double counts rows.  No watermark is set: no row is ever
dropped for being late, and every conversation stays in the state store, on
the executors' disks.  Accounts and the calendar are static tables, read afresh
per batch.

Run with ``available_now=True`` a query processes every file that arrived
since the last run and stops -- the incremental form of the same job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from supportlens.functions.kpi import answered_count, answered_in_time, chat_count, outside_count, ratio
from supportlens.operators.calendar import fill_calendar
from supportlens.plans.kpis import MART_COLUMNS, kpi_summary
from supportlens.schemas import ACCOUNTS, CALENDAR_DAYS, CHAT_PARTS, CHATS, OPTIONAL_COLUMNS, REQUIRED_COLUMNS
from supportlens.sources.tables import read_source
from supportlens.streaming.chat_state import ChatState, DayResult

_STREAM_CHAT_COLUMNS = (
    "conversation_id",
    "client_id",
    "author_contact_id",
    "agent_assignee_id",
    "created_at_utc",
    "was_conversation_outside_office_hours",
    "rating",
    "first_closed_at_utc",
    "last_closed_at_utc",
)
_STREAM_PART_COLUMNS = ("conversation_id", "created_at_utc", "is_first_agent_reply")

# Keeps state on disk instead of in the executors' heaps.
_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"


def source_schema(source: str, columns: Iterable[str]) -> T.StructType:
    types = REQUIRED_COLUMNS[source] | OPTIONAL_COLUMNS.get(source, {})
    return T.StructType([T.StructField(c, types[c], True) for c in columns])


CHAT_STREAM_SCHEMA = source_schema(CHATS, _STREAM_CHAT_COLUMNS)
PART_STREAM_SCHEMA = source_schema(CHAT_PARTS, _STREAM_PART_COLUMNS)


# ---------------------------------------------------------------- results per day


def _mart_rows(facts: DataFrame, days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows of the corrected daily mart for the changed calendar days."""
    daily = kpi_summary(facts.withColumnRenamed("created_day", "date_day"), ["date_day"])
    spine = calendar.select("date_day").join(
        F.broadcast(days.withColumnRenamed("day", "date_day")), "date_day", "left_semi"
    )
    return fill_calendar(spine, daily, ["date_day"], MART_COLUMNS[1:]).select(*MART_COLUMNS)


def _volume_rows(facts: DataFrame, days: DataFrame, calendar: DataFrame) -> DataFrame:
    return facts.groupBy(F.col("created_day").alias("date_day")).agg(chat_count(), outside_count())


def _sla_rows(facts: DataFrame, days: DataFrame, calendar: DataFrame) -> DataFrame:
    daily = facts.groupBy(F.col("created_day").alias("date_day")).agg(
        chat_count(), answered_count("chat_first_response_60_sec_count")
    )
    return daily.withColumn("chat_reachability", ratio("chat_first_response_60_sec_count", "chat_count"))


def _alert_rows(facts: DataFrame, days: DataFrame, calendar: DataFrame) -> DataFrame:
    missed = facts.filter(~F.coalesce(answered_in_time(), F.lit(False)))
    return missed.select(
        "conversation_id", "client_id", "created_at_utc", "first_agent_replied_at_utc", "created_day"
    )


RESULTS = {
    "daily_kpis": DayResult(_mart_rows, "date_day"),
    "daily_chat_volume": DayResult(_volume_rows, "date_day"),
    "first_response_sla": DayResult(_sla_rows, "date_day"),
    "sla_breach_alerts": DayResult(_alert_rows, "created_day"),
}

# Results that need no messages; their streams don't read any.
WITHOUT_PARTS = {"daily_chat_volume"}

# Columns each result is published with.
RESULT_COLUMNS = {
    "daily_kpis": MART_COLUMNS,
    "daily_chat_volume": ("date_day", "chat_count", "chats_outside_business_hours_count"),
    "first_response_sla": ("date_day", "chat_count", "chat_first_response_60_sec_count", "chat_reachability"),
    "sla_breach_alerts": ("conversation_id", "client_id", "created_at_utc", "first_agent_replied_at_utc"),
}


# ---------------------------------------------------------------- the stream


def changed_conversations(
    spark: SparkSession, chats_path: str, parts_path: str | None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of conversations as each batch leaves them: chat columns and
    ``first_agent_replied_at_utc``.  Without ``parts_path`` no messages are read.
    """

    def files(path: str, schema: T.StructType) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)

    no_reply = F.lit(None).cast("timestamp_ntz").alias("reply")
    rows = files(chats_path, CHAT_STREAM_SCHEMA).select("conversation_id", F.struct(*_STREAM_CHAT_COLUMNS[1:]).alias("chat"), no_reply)
    if parts_path is not None:
        no_chat = F.lit(None).cast(rows.schema["chat"].dataType).alias("chat")
        replies = files(parts_path, PART_STREAM_SCHEMA).filter("is_first_agent_reply")
        rows = rows.unionByName(replies.select("conversation_id", no_chat, F.col("created_at_utc").alias("reply")))
    # Copies of a chat are identical, so the largest is any of them.
    state = rows.groupBy("conversation_id").agg(F.max("chat").alias("chat"), F.min("reply").alias("first_agent_replied_at_utc"))
    return state.filter("chat is not null").select("conversation_id", "chat.*", "first_agent_replied_at_utc")


def start_with_state_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query whose state store is on the executors' disks."""
    before = spark.conf.get(_STATE_STORE_SETTING)
    spark.conf.set(_STATE_STORE_SETTING, _STATE_STORE)
    try:
        return writer.start()
    finally:
        spark.conf.set(_STATE_STORE_SETTING, before)


def start_kpi_stream(
    spark: SparkSession,
    chats_path: str,
    parts_path: str,
    accounts_path: str,
    calendar_path: str,
    state_dir: str,
    results: Iterable[str],
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str = "1 minute",
) -> tuple[ChatState, StreamingQuery]:
    """Start the query that keeps ``results`` current under ``state_dir``.

    ``available_now`` processes what has arrived and stops; otherwise the
    query runs every ``processing_time`` until stopped.
    """
    results = set(results)
    state = ChatState(spark, f"{state_dir.rstrip('/')}/state", {n: RESULTS[n] for n in results})

    def fold(batch: DataFrame, batch_id: int) -> None:
        accounts = read_source(spark, accounts_path, ACCOUNTS).select("client_id", "is_test_account")
        calendar = read_source(spark, calendar_path, CALENDAR_DAYS).select("date_day")
        state.apply(batch_id, batch, accounts, calendar)

    changed = changed_conversations(spark, chats_path, None if results <= WITHOUT_PARTS else parts_path, max_files_per_trigger)
    writer = (
        changed.writeStream.outputMode("update")
        .foreachBatch(fold)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return state, start_with_state_on_disk(spark, writer)


def read_result(state: ChatState, name: str) -> DataFrame:
    """The current rows of result ``name``, in its published columns."""
    return state.result(name).select(*RESULT_COLUMNS[name])


def run_until_caught_up(
    spark: SparkSession,
    chats_path: str,
    parts_path: str,
    accounts_path: str,
    calendar_path: str,
    state_dir: str,
    result: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every file that arrived since the last run, then return ``result``."""
    state, query = start_kpi_stream(
        spark,
        chats_path,
        parts_path,
        accounts_path,
        calendar_path,
        state_dir,
        [result],
        available_now=True,
        max_files_per_trigger=max_files_per_trigger,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_result(state, result)
