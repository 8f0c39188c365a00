"""Writing small hand-made source tables for tests."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from supportlens.schemas import OPTIONAL_COLUMNS, REQUIRED_COLUMNS


def write_tables(spark: SparkSession, folder: str, **tables: list[dict]) -> str:
    """Write each source of the library with the given rows; columns left out of a row are NULL."""
    for name, required in REQUIRED_COLUMNS.items():
        columns = required | OPTIONAL_COLUMNS.get(name, {})
        schema = T.StructType([T.StructField(n, t) for n, t in columns.items()])
        rows = [tuple(row.get(n) for n in columns) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
