"""Environments, snapshots, staging views and stored tables.

An environment is a lower-case name: ``prod`` reads the raw tables where the
platform delivers them; every other environment (``dev``, a developer's own)
reads a snapshot copy of them, so work there never touches production data
and does not move while the raw tables change.

Everything an environment writes lives under its own folder of the
*warehouse*, a shared location every executor can reach::

    <warehouse>/<env>/src/runs/<run>/src_<source>/    snapshot copies
    <warehouse>/<env>/src/_commits/                    one row per finished refresh
    <warehouse>/<env>/marts/<table>/runs/<run>/        stored mart versions
    <warehouse>/<env>/marts/<table>/_commits/          one row per finished build

A refresh or a build writes into a folder of its own run and appends its
commit row only after every table of the run is complete.  Readers take the
latest committed run, so a run that stops half-way is never seen, a repeated
run simply supersedes it, and replacing a table or a whole snapshot needs no
delete: the previous version stays readable until the new one is committed.
Old run folders are left for the storage's retention policy.

The catalog mirrors the files for SQL users: databases ``<env>_src_<id>``,
``<env>_staging_<id>`` and ``<env>_marts_<id>`` (the session catalog has a single
namespace level, so environment, layer and an id of the warehouse share one name).
"""

from __future__ import annotations

import datetime
import hashlib
import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supportlens.schemas import SOURCE_NAMES
from supportlens.sources.tables import Sources, conform, table_path

PROD = "prod"

# Snapshot copy and staging view of each source, by source name.
SNAPSHOT_TABLES = {name: f"src_{name}" for name in SOURCE_NAMES}
STAGING_VIEWS = {name: f"stg_{name}" for name in SOURCE_NAMES}

# Session setting naming the warehouse; without it the shared checkpoint folder is used.
WAREHOUSE_SETTING = "supportlens.warehouse.dir"

_ENV_NAME = re.compile(r"^[a-z][a-z0-9_]*$")
_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("committed_at_utc", T.TimestampNTZType(), False),
    ]
)


class EnvironmentError_(RuntimeError):
    """An environment is misused: prod asked to take a snapshot, or nothing to read."""


class ProductionRefused(EnvironmentError_):
    """The production environment never gets a snapshot."""


class NoSnapshot(EnvironmentError_):
    """A non-production environment was read before its first snapshot refresh."""


def check_environment(env: str) -> str:
    if not _ENV_NAME.match(env or ""):
        raise ValueError(f"environment name {env!r} must be lower-case letters, digits and '_'")
    return env


def warehouse_dir(spark: SparkSession) -> str:
    """The shared folder the library writes to.

    ``supportlens.warehouse.dir`` when the session sets it, else a folder
    inside the cluster's ``spark.checkpoint.dir``.  A local session without
    either gets a fresh folder of its own; a cluster session without either is
    refused, since a machine-local folder would not be seen by the executors.
    """
    configured = spark.conf.get(WAREHOUSE_SETTING, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return f"{checkpoint.rstrip('/')}/supportlens"
    if spark.sparkContext.master.startswith("local"):
        own = tempfile.mkdtemp(prefix="supportlens-")
        spark.sparkContext.setCheckpointDir(os.path.join(own, "checkpoints"))
        spark.conf.set(WAREHOUSE_SETTING, own)
        return own
    raise EnvironmentError_(
        f"set {WAREHOUSE_SETTING} or spark.checkpoint.dir to a folder shared by the cluster"
    )


def new_run_id() -> str:
    """Sortable, unique name of one refresh or build."""
    now = datetime.datetime.now(datetime.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}Z-{uuid.uuid4().hex[:8]}"


def stored(rows: DataFrame) -> DataFrame:
    """Write an intermediate table to the warehouse and read it back.

    Work that builds on it, such as the next step of an iteration, starts from the files, also
    after executors are lost.
    """
    path = f"{warehouse_dir(rows.sparkSession)}/intermediate/{new_run_id()}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _bare(path: str) -> str:
    path = re.sub(r"^file:(//)?", "", path)
    return os.path.normpath(path) + "/"


def _overlaps(a: str, b: str) -> bool:
    a, b = _bare(a), _bare(b)
    return a.startswith(b) or b.startswith(a)


def _sql_path(path: str) -> str:
    return path.replace("`", "``")


class VersionedTable:
    """A table replaced whole by each committed run (see the module notes)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def run_path(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def latest_run(self) -> str | None:
        """The last committed run, or None before the first commit."""
        try:
            commits = self.spark.read.schema(_COMMIT_SCHEMA).parquet(self.commits_path)
            row = commits.agg(F.max_by("run_id", F.struct("committed_at_utc", "run_id"))).first()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return row[0] if row else None

    def commit(self, run_id: str) -> None:
        """Make ``run_id`` the current version (one small appended file)."""
        stamp = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
        row = self.spark.createDataFrame([(run_id, stamp)], _COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.commits_path)

    def write(self, rows: DataFrame, run_id: str | None = None) -> str:
        """Write ``rows`` as a new version and commit it; returns the run id."""
        run_id = run_id or new_run_id()
        rows.write.mode("overwrite").parquet(self.run_path(run_id))
        self.commit(run_id)
        return run_id

    def read(self) -> DataFrame:
        run_id = self.latest_run()
        if run_id is None:
            raise EnvironmentError_(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.run_path(run_id))


class Warehouse:
    """The environments of one deployment: raw tables plus the warehouse folder.

    ``raw_dir`` holds the delivered tables as ``<name>.parquet``; it is only
    ever read.  ``root`` is the warehouse folder (default: :func:`warehouse_dir`).
    """

    def __init__(self, spark: SparkSession, raw_dir: str, root: str | None = None):
        self.spark = spark
        self.raw_dir = raw_dir.rstrip("/")
        self.root = (root or warehouse_dir(spark)).rstrip("/")

    # ------------------------------------------------------------ layout

    def env_root(self, env: str) -> str:
        return f"{self.root}/{check_environment(env)}"

    def _snapshot(self, env: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.env_root(env)}/src")

    def mart(self, env: str, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.env_root(env)}/marts/{name}")

    def _database_name(self, env: str, layer: str) -> str:
        """Unique to this warehouse, so that two of them can share a catalog and an environment's name."""
        own = hashlib.sha256(_bare(self.root).encode()).hexdigest()[:8]
        return f"{check_environment(env)}_{layer}_{own}"

    def _database(self, env: str, layer: str) -> str:
        name = self._database_name(env, layer)
        location = _sql_path(f"{self.env_root(env)}/catalog/{layer}")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
        return name

    # ------------------------------------------------------------ reading

    def snapshot_paths(self, env: str) -> dict[str, str]:
        """Locations of the current snapshot copies of a non-prod environment."""
        if check_environment(env) == PROD:
            raise ProductionRefused("prod reads the raw tables; it has no snapshot")
        snapshot = self._snapshot(env)
        run_id = snapshot.latest_run()
        if run_id is None:
            raise NoSnapshot(f"environment {env!r} has no snapshot; refresh it first")
        return {name: f"{snapshot.run_path(run_id)}/{SNAPSHOT_TABLES[name]}" for name in SOURCE_NAMES}

    def source_paths(self, env: str) -> dict[str, str]:
        """Where ``env`` reads each source: raw in prod, the snapshot elsewhere."""
        if check_environment(env) == PROD:
            return {name: table_path(self.raw_dir, name) for name in SOURCE_NAMES}
        return self.snapshot_paths(env)

    def sources(self, env: str) -> Sources:
        return Sources(self.spark, self.source_paths(env))

    def read_source(self, env: str, name: str) -> DataFrame:
        """One source as stored for ``env``: columns, types and rows unchanged."""
        if name not in SOURCE_NAMES:
            raise ValueError(f"unknown source {name!r}; expected one of {SOURCE_NAMES}")
        stored = self.spark.read.parquet(self.source_paths(env)[name])
        conform(stored, name)  # fails on a missing or unreadable column
        return stored

    # ------------------------------------------------------------ writing

    def refresh_snapshot(
        self, env: str, tables: Iterable[str] = SOURCE_NAMES, change: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Copy the raw tables into a new snapshot of ``env`` and switch to it.

        Refuses prod before anything is written, and any warehouse that
        overlaps the raw folder.  Each copy is a distributed read and write of
        every row and column as stored, or as ``change`` returns it; the raw tables
        are only read.  Returns one row per copy with the number of rows read back from it.
        """
        if check_environment(env) == PROD:
            raise ProductionRefused("refusing to snapshot into prod")
        if _overlaps(self.env_root(env), self.raw_dir):
            raise EnvironmentError_(f"snapshot folder of {env!r} overlaps the raw tables")
        tables = list(tables)
        snapshot = self._snapshot(env)
        run_id = new_run_id()
        run = snapshot.run_path(run_id)
        for name in tables:
            raw = self.spark.read.parquet(table_path(self.raw_dir, name))
            copy = raw if change is None else change(raw)
            copy.write.mode("overwrite").parquet(f"{run}/{SNAPSHOT_TABLES[name]}")
        snapshot.commit(run_id)
        self._register_snapshot(env, {n: f"{run}/{SNAPSHOT_TABLES[n]}" for n in tables})
        counts = [
            (SNAPSHOT_TABLES[name], name, self.spark.read.parquet(f"{run}/{SNAPSHOT_TABLES[name]}").count())
            for name in tables
        ]
        return self.spark.createDataFrame(
            counts, "snapshot_table string, source_table string, row_count bigint"
        )

    def _register_snapshot(self, env: str, paths: dict[str, str]) -> None:
        """Point ``<env>_src`` at the given copies and drop every other table there."""
        database = self._database(env, "src")
        wanted = {SNAPSHOT_TABLES[name] for name in paths}
        for table in self.spark.catalog.listTables(database):
            if table.tableType != "VIEW" and table.name not in wanted:
                self.spark.sql(f"DROP TABLE IF EXISTS {database}.{table.name}")
        for name, path in paths.items():
            qualified = f"{database}.{SNAPSHOT_TABLES[name]}"
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{_sql_path(path)}'")

    def publish_staging_views(self, env: str) -> DataFrame:
        """One view per source in ``<env>_staging``, copying no data.

        In prod a view reads the raw table directly; elsewhere it reads the
        ``<env>_src`` table that a refresh re-points, so the views follow every
        later refresh without being published again.  Returns one row per view
        with the rows it returns at the time of the call.
        """
        database = self._database(env, "staging")
        if env == PROD:
            targets = {n: f"parquet.`{_sql_path(table_path(self.raw_dir, n))}`" for n in SOURCE_NAMES}
        else:
            src = self._database(env, "src")
            registered = {t.name for t in self.spark.catalog.listTables(src)}
            if not set(SNAPSHOT_TABLES.values()) <= registered:
                self._register_snapshot(env, self.snapshot_paths(env))
            targets = {n: f"{src}.{SNAPSHOT_TABLES[n]}" for n in SOURCE_NAMES}
        counts = []
        for name in SOURCE_NAMES:
            view = f"{database}.{STAGING_VIEWS[name]}"
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {targets[name]}")
            counts.append((STAGING_VIEWS[name], name, self.spark.table(view).count()))
        return self.spark.createDataFrame(counts, "view_name string, source_table string, row_count bigint")

    def staging_sources(self, env: str) -> Sources:
        """The sources of ``env`` as its staging views publish them."""
        database = self._database_name(env, "staging")
        return Sources.from_catalog(self.spark, {n: f"{database}.{STAGING_VIEWS[n]}" for n in SOURCE_NAMES})

    def store_mart(self, env: str, name: str, rows: DataFrame) -> DataFrame:
        """Replace mart ``name`` of ``env`` whole with ``rows``; returns the stored table.

        The new version becomes visible only once completely written, and the
        catalog table ``<env>_marts.<name>`` is pointed at it.
        """
        table = self.mart(env, name)
        run_id = table.write(rows)
        database = self._database(env, "marts")
        self.spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        location = _sql_path(table.run_path(run_id))
        self.spark.sql(f"CREATE TABLE {database}.{name} USING parquet LOCATION '{location}'")
        return self.spark.read.parquet(table.run_path(run_id))
