"""Longest silence per chat when conversations are cut into many small time
slices, so that the slice borders carry the answer; it must equal the chat-by-chat DuckDB statement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duckdb_rows
from supportlens.functions.time import epoch_micro
from supportlens.plans import quality
from supportlens.reference_sql import reference_sql
from supportlens.sources.tables import Sources


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("slice_seconds", [1, 60, 86400])
def test_gaps_with_narrow_and_wide_slices(spark, request, folder, slice_seconds):
    path = request.getfixturevalue(folder)
    result = quality.longest_idle_gap_per_chat(Sources.from_folder(spark, path), slice_seconds=slice_seconds)
    assert_same_rows(result, path, reference_sql("longest_idle_gap_per_chat"))


def test_epoch_micro_matches_duckdb(spark, odd):
    parts = spark.read.parquet(f"{odd}/chat_parts.parquet").filter(F.col("created_at_utc").isNotNull())
    got = {r[0]: r[1] for r in parts.select("conversation_part_id", epoch_micro("created_at_utc")).collect()}
    _, rows = duckdb_rows(
        odd, "select conversation_part_id, epoch_us(created_at_utc) from chat_parts where created_at_utc is not null"
    )
    assert got == dict(rows)
