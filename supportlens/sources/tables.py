"""Reading the sources with their required columns checked.

A source is read as it is stored: no row is filtered, trimmed, recased or
deduplicated here.  The only change is a lossless widening cast (say ``int``
ids read as ``bigint``); a missing column or one that cannot be read at its
required type fails before any job starts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.schemas import (
    ACCOUNTS,
    CALENDAR_DAYS,
    CHAT_PARTS,
    CHATS,
    OPENING_HOURS,
    OPTIONAL_COLUMNS,
    REPORT_SOURCE_NAMES,
    REQUIRED_COLUMNS,
    SOURCE_NAMES,
    SURVEY_ANSWERS,
    SchemaError,
    readable_as,
)


def conform(df: DataFrame, source: str, optional: Iterable[str] = ()) -> DataFrame:
    """Check ``df`` against the required (and asked-for optional) columns of ``source``.

    Columns already at their type are left alone, losslessly widenable ones are
    cast, and every other column of ``df`` is kept as it is.
    """
    wanted = dict(REQUIRED_COLUMNS[source])
    for name in optional:
        wanted[name] = OPTIONAL_COLUMNS[source][name]
    present = {f.name: f.dataType for f in df.schema.fields}
    problems, casts = [], {}
    for name, dtype in wanted.items():
        if name not in present:
            problems.append(f"missing column {name!r}")
        elif present[name] != dtype:
            if readable_as(present[name], dtype):
                casts[name] = F.col(name).cast(dtype)
            else:
                problems.append(
                    f"column {name!r} is {present[name].simpleString()}, "
                    f"expected {dtype.simpleString()}"
                )
    if problems:
        raise SchemaError(f"source {source!r}: " + "; ".join(problems))
    return df.withColumns(casts) if casts else df


def read_source(
    spark: SparkSession, path: str, source: str, optional: Iterable[str] = ()
) -> DataFrame:
    """Read one source table from Parquet at ``path`` and conform it."""
    return conform(spark.read.parquet(path), source, optional)


def read_chats(spark: SparkSession, path: str) -> DataFrame:
    return read_source(spark, path, CHATS)


def read_chat_parts(spark: SparkSession, path: str) -> DataFrame:
    return read_source(spark, path, CHAT_PARTS)


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    return read_source(spark, path, ACCOUNTS)


def read_calendar(spark: SparkSession, path: str) -> DataFrame:
    return read_source(spark, path, CALENDAR_DAYS)


def table_path(root: str, name: str) -> str:
    """Location of a raw source under a folder that holds one Parquet table per source."""
    return f"{root.rstrip('/')}/{name}.parquet"


class Sources:
    """The sources of one environment, each read and checked on first use.

    ``paths`` maps a source name to its Parquet location, or, with
    ``catalog=True``, to the catalog table or view that publishes it.  Jobs
    that need only some of the tables never open the others.
    """

    def __init__(self, spark: SparkSession, paths: Mapping[str, str], catalog: bool = False):
        missing = [n for n in SOURCE_NAMES if n not in paths]
        if missing:
            raise ValueError(f"no location given for sources {missing}")
        self.spark = spark
        self.paths = dict(paths)
        self.catalog = catalog

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "Sources":
        """Sources stored as ``<root>/<name>.parquet``."""
        return cls(spark, {n: table_path(root, n) for n in (*SOURCE_NAMES, *REPORT_SOURCE_NAMES)})

    @classmethod
    def from_catalog(cls, spark: SparkSession, names: Mapping[str, str]) -> "Sources":
        """Sources published as catalog tables or views, ``names`` by source."""
        return cls(spark, names, catalog=True)

    def read(self, name: str, optional: Iterable[str] = ()) -> DataFrame:
        if self.catalog:
            return conform(self.spark.table(self.paths[name]), name, optional)
        return read_source(self.spark, self.paths[name], name, optional)

    @cached_property
    def chats(self) -> DataFrame:
        return self.read(CHATS)

    @cached_property
    def chat_parts(self) -> DataFrame:
        return self.read(CHAT_PARTS)

    @cached_property
    def accounts(self) -> DataFrame:
        return self.read(ACCOUNTS)

    @cached_property
    def calendar_days(self) -> DataFrame:
        return self.read(CALENDAR_DAYS)

    @cached_property
    def opening_hours(self) -> DataFrame:
        return self.read(OPENING_HOURS)

    @cached_property
    def survey_answers(self) -> DataFrame:
        return self.read(SURVEY_ANSWERS)
