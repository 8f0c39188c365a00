"""Keeping day-keyed results current as chats and parts arrive.

What has been delivered of a conversation -- its chat row and its earliest
flagged reply -- is kept by the stream itself, in Spark's state store.  Each
batch hands over the conversations it changed, and :class:`ChatState` stores
what follows from them:

* ``facts/``    per run, the changed conversations as they are now, partitioned
  by ``created_month`` (months rather than days keep a backfill from writing a
  folder per day);
* ``days/``     per run, the creation days it changed;
* ``results/<name>/``  per run, the rows of those days for every result;
* ``_commits/`` one row per finished run, appended last.

Each batch writes under a run id of its own and commits last; every reader
takes only committed runs.  A batch that stops half-way is therefore never
seen, and when it is replayed it writes under a new run id; a batch whose
commit exists is skipped.  A result is read as, for each day, the slice of
the latest committed run that changed that day.

The days a batch changes are the creation days of its conversations (a late
part changes its chat's day, not its own).  Only the facts of those days'
months are read back, so a batch costs what it changes, not what has arrived
since the beginning.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supportlens.functions.time import month_start, utc_day
from supportlens.operators.accounts import exclude_test_accounts
from supportlens.operators.chat_facts import with_durations

# A result maps (facts of the changed days' real chats, changed days, calendar)
# to rows carrying the day they belong to in column ``day_column``.
ResultBuilder = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]

_COMMITS = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("run_id", T.StringType(), False),
        T.StructField("committed_at_utc", T.TimestampNTZType(), False),
    ]
)


class DayResult:
    """A result kept per day: its builder and the column that holds the day."""

    def __init__(self, build: ResultBuilder, day_column: str):
        self.build = build
        self.day_column = day_column


class ChatState:
    """The changed conversations under ``root`` and the results kept from them."""

    def __init__(self, spark: SparkSession, root: str, results: Mapping[str, DayResult]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.results = dict(results)

    # ------------------------------------------------------------ reading

    def _read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        try:
            return reader.parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def commits(self) -> DataFrame | None:
        return self._read("_commits", _COMMITS)

    def is_committed(self, batch_id: int) -> bool:
        commits = self.commits()
        return commits is not None and not commits.filter(F.col("batch_id") == batch_id).isEmpty()

    def _committed(self, name: str, schema: T.StructType | None = None, extra_run: str | None = None) -> DataFrame | None:
        """Rows of state table ``name`` from committed runs (and ``extra_run``)."""
        rows = self._read(name, schema)
        if rows is None:
            return None
        runs = self.commits()
        run_ids = None if runs is None else runs.select("run_id")
        if extra_run is not None:
            own = self.spark.createDataFrame([(extra_run,)], "run_id string")
            run_ids = own if run_ids is None else run_ids.unionByName(own)
        if run_ids is None:
            return None
        return rows.join(run_ids, "run_id", "left_semi")

    def result(self, name: str) -> DataFrame:
        """Result ``name``: per day, the rows of the latest committed run for that day."""
        spec = self.results[name]
        slices = self._committed(f"results/{name}")
        days = self._committed("days")
        if slices is None or days is None:
            raise RuntimeError(f"result {name!r} has no committed run under {self.root}")
        latest = (
            days.join(self.commits().select("run_id", "batch_id"), "run_id")
            .groupBy("day")
            .agg(F.max_by("run_id", F.struct("batch_id", "run_id")).alias("run_id"))
            .withColumnRenamed("day", spec.day_column)
        )
        return slices.join(latest, ["run_id", spec.day_column], "left_semi").drop("run_id")

    # ------------------------------------------------------------ one batch

    def apply(self, batch_id: int, conversations: DataFrame, accounts: DataFrame, calendar: DataFrame) -> bool:
        """Store the conversations a batch changed, as they are now, and the results of their
        days; False when the batch was committed before.

        ``conversations`` holds chat columns and ``first_agent_replied_at_utc``.
        """
        if self.is_committed(batch_id):
            return False
        first_run = self.commits() is None
        run_id = f"r{batch_id:012d}-{uuid.uuid4().hex[:12]}"

        changed = conversations.withColumns(
            {
                "batch_id": F.lit(batch_id).cast("bigint"),
                "created_day": utc_day("created_at_utc"),
                "created_month": month_start("created_at_utc"),
            }
        )
        # A batch without chats writes no file, so the schema can't come from the files.
        schema = T.StructType([*changed.schema.fields, T.StructField("run_id", T.StringType())])
        # One writer per creation month of the batch; adaptive execution splits a
        # month that holds a large share of the batch.
        changed.hint("rebalance", "created_month").write.partitionBy("created_month").parquet(f"{self.root}/facts/run_id={run_id}")

        own = self._read("facts", schema).filter(F.col("run_id") == run_id)
        changed_days = own.select(F.col("created_day").alias("day"))
        if first_run:
            changed_days = changed_days.unionByName(calendar.select(F.col("date_day").alias("day")))
        changed_days.distinct().write.parquet(f"{self.root}/days/run_id={run_id}")
        days = self._read("days").filter(F.col("run_id") == run_id).select("day")

        facts = self._facts_of_days(self._committed("facts", schema, run_id), own, accounts, days)
        for name, spec in self.results.items():
            rows = spec.build(facts, days, calendar)
            rows.write.parquet(f"{self.root}/results/{name}/run_id={run_id}")
        self._commit(batch_id, run_id)
        return True

    def _facts_of_days(self, facts: DataFrame, own: DataFrame, accounts: DataFrame, days: DataFrame) -> DataFrame:
        """Chat-level facts of the real chats created on ``days``, each as the latest batch left it."""
        # Months as constants let the scan skip all other folders; there are as many as the batch touches.
        months = [row.created_month for row in own.select("created_month").distinct().collect()]
        on_days = facts.filter(F.col("created_month").isin(months)).join(days.withColumnRenamed("day", "created_day"), "created_day", "left_semi")
        columns = [c for c in on_days.columns if c not in ("run_id", "created_month", "created_day", "batch_id")]
        latest = on_days.groupBy("conversation_id").agg(F.max_by(F.struct(*columns), "batch_id").alias("chat")).select("chat.*")
        return with_durations(exclude_test_accounts(latest, accounts))

    def _commit(self, batch_id: int, run_id: str) -> None:
        stamp = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
        row = self.spark.createDataFrame([(batch_id, run_id, stamp)], _COMMITS)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
