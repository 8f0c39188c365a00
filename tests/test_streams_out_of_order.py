"""Streams whose first batch holds messages only, and warehouses that share a catalog."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from supportlens import jobs
from supportlens.sources.store import Warehouse
from supportlens.streaming.chat_state import ChatState


def _deliver(spark, source, landing, name):
    spark.read.parquet(f"{source}/{name}.parquet").write.mode("append").parquet(f"{landing}/{name}.parquet")


def test_messages_before_any_chat(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    for name in ("accounts", "calendar_days", "chat_parts"):
        _deliver(spark, odd, landing, name)
    empty = spark.read.parquet(f"{odd}/chats.parquet").limit(0)
    empty.write.parquet(f"{landing}/chats.parquet")
    options = {"warehouse": os.path.join(scratch, "warehouse"), "state_dir": os.path.join(scratch, "state")}
    first = jobs.daily_kpis_streaming(spark, landing, **options)
    assert first.agg({"chat_count": "sum"}).first()[0] == 0
    _deliver(spark, odd, landing, "chats")
    streamed = jobs.daily_kpis_streaming(spark, landing, **options)
    batch = jobs.daily_kpis(spark, odd, warehouse=os.path.join(scratch, "batch"))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.select(*streamed.columns).collect()))


def test_warehouses_with_one_environment_name(spark, odd, sf001, scratch):
    stores = [Warehouse(spark, raw, os.path.join(scratch, str(k))) for k, raw in enumerate([odd, sf001])]
    for store in stores:
        store.refresh_snapshot("dev")
    for store in stores:
        counted = {r.source_table: r.row_count for r in store.publish_staging_views("dev").collect()}
        assert counted["chats"] == spark.read.parquet(f"{store.raw_dir}/chats.parquet").count()


def test_as_written_mart_is_stored_and_replaced(spark, odd, sf001, scratch):
    jobs.daily_kpis_as_written(spark, sf001, warehouse=scratch)
    second = jobs.daily_kpis_as_written(spark, odd, warehouse=scratch)
    stored = Warehouse(spark, odd, scratch).mart("prod", "daily_kpis_as_written").read()
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, second.collect()))


def test_interrupted_batch_is_repeated_without_double_counting(spark, odd, scratch, monkeypatch):
    landing = os.path.join(scratch, "landing")
    for name in ("accounts", "calendar_days", "chat_parts", "chats"):
        _deliver(spark, odd, landing, name)
    options = {"warehouse": os.path.join(scratch, "warehouse"), "state_dir": os.path.join(scratch, "state")}
    jobs.daily_kpis_streaming(spark, landing, **options)
    for name in ("chat_parts", "chats"):
        _deliver(spark, odd, landing, name)

    def stopped(self, batch_id, run_id):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patched:
        patched.setattr(ChatState, "_commit", stopped)
        with pytest.raises(StreamingQueryException):
            jobs.daily_kpis_streaming(spark, landing, **options)
    streamed = jobs.daily_kpis_streaming(spark, landing, **options)
    batch = jobs.daily_kpis(spark, odd, warehouse=os.path.join(scratch, "batch"))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.select(*streamed.columns).collect()))


def test_chat_volume_reads_no_messages(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    for name in ("accounts", "calendar_days", "chats"):
        _deliver(spark, odd, landing, name)
    options = {"warehouse": os.path.join(scratch, "warehouse"), "state_dir": os.path.join(scratch, "state")}
    counted = jobs.daily_chat_volume_streaming(spark, landing, **options)
    real = jobs.exclude_test_accounts(spark, odd).select("conversation_id").distinct().count()
    assert counted.agg({"chat_count": "sum"}).first()[0] == real
