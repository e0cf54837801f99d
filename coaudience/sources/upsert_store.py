"""Merge-on-read Parquet tables, updated atomically by named transactions called deliveries.

    0000000102-3f9c41d0/<table>/part-....parquet                 rows changed by one delivery
    _commits/00/00/00/01/0000000102-3f9c41d0.changes.<delivery>  commit marker (empty file)
    _deliveries/<hash of its name>/0000000102-3f9c41d0           index from name to commit marker

A delivery writes only the rows it changes, and reads return the latest version of each key. The
commit marker is written last, so a failed delivery is never visible and is safe to retry, while a
committed one is detected by name. Nothing is overwritten or deleted; cleanup of compacted
directories is left to the storage retention policy. Concurrent writers are not supported.

Markers are sharded by version prefix, so opening a store never lists its full history.
"""

import hashlib
import textwrap
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from coaudience.filesystem import HadoopDirectory
from coaudience.sources.tables import empty_table
from coaudience.workspace import PLAIN_ENCODING, short_lived_scratch

# Maximum number of versions merged on read. At this limit, the small versions are compacted.
MAX_VERSIONS = 16

# Commit kinds: a full snapshot, one delivery's changes, or a compaction of all changes starting at
# the version after the dash.
SNAPSHOT = "snapshot"
CHANGES = "changes"
FOLDED = "since-"

# Number of directory levels above a commit marker, each named after two digits of its version.
MARKER_DEPTH = 4


@dataclass(frozen=True)
class TableSpec:
    """A table's directory name, column types and non-null key columns.

    ``partition`` is a SQL expression for a row's partition value, so lookups can prune partitions.
    ``summed`` names a column that deliveries write as increments, and ``combined`` maps each value
    column to an associative SQL aggregate. Both avoid a read before each write. Keys are never
    deleted from a ``combined`` table.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...]
    partition: str | None = None
    summed: str | None = None
    combined: dict[str, str] | None = None

    @property
    def stored_schema(self) -> str:
        columns_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )
        return f"{columns_ddl}, deleted boolean, version bigint"


class CommitMarker(NamedTuple):
    """The parsed file name of a commit marker."""

    folder: str
    kind: str
    delivery: str

    @property
    def version(self) -> int:
        return _parse_version(self.folder)

    @property
    def since(self) -> int:
        """The earliest version whose changes are included in this commit."""
        return int(
            {SNAPSHOT: 0, CHANGES: self.version}.get(
                self.kind, self.kind[len(FOLDED) :]
            )
        )


class Transaction:
    """The staged, uncommitted changes of one delivery."""

    def __init__(self, name: str, path: str, version: int):
        self.name = name
        self._path = path
        self._version = version

    def upsert(
        self, table: TableSpec, df: DataFrame, deleted: str = "false"
    ) -> DataFrame:
        """Stage ``df`` (one row per key) and return the stored rows. Call once per table.

        Rows matching the SQL predicate ``deleted`` are written as tombstones that delete their key.
        """
        path = f"{self._path}/{table.name}"
        cast_exprs = (
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in table.columns.items()
        )
        staged_df = df.selectExpr(
            *cast_exprs, f"{deleted} AS deleted", f"{self._version}L AS version"
        )
        writer = staged_df.write
        if table.partition:
            partitioned_df = staged_df.withColumn("part", expr(table.partition))
            writer = partitioned_df.hint("rebalance", "part").write.partitionBy("part")
        writer.options(**PLAIN_ENCODING).parquet(path)
        return (
            df.sparkSession.read.schema(staged_df.schema)
            .parquet(path)
            .drop("version", "part")
        )


class UpsertStore:
    """A transactional store for ``tables`` at ``path``, which need not exist yet.

    ``settings`` identifies any other configuration the data depends on. It cannot change after the
    first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Sequence[TableSpec],
        max_versions: int = MAX_VERSIONS,
        settings: str = "defaults",
    ):
        self._spark = spark
        self._folder = HadoopDirectory(spark, path)
        self._tables = tables
        self._max_versions = max_versions
        self._settings = settings
        self._live = self._live_commits()
        if other_settings := set(self._markers("_settings")) - {settings}:
            raise ValueError(
                f"{path} was built with {other_settings.pop()}, not with {settings}"
            )

    def is_empty(self) -> bool:
        """Return whether the store has no commits yet."""
        return not self._live

    def has(self, delivery_name: str) -> bool:
        """Return whether the named delivery has been committed."""
        return bool(self._commits_named(delivery_name))

    def versions(
        self,
        table: TableSpec,
        keys_df: DataFrame | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Return every ``version`` of the table's rows, optionally semi-joined with ``keys_df``.

        ``keys_df`` has a subset of the key columns. If it is small, Spark broadcasts it and only
        matching rows are shuffled. If ``partitions`` is given, only those partitions are scanned.
        """
        versions_df = self._scan(table, self._live, partitions)
        if keys_df is None:
            return versions_df
        return versions_df.join(keys_df, keys_df.columns, "left_semi")

    def lookup(
        self,
        table: TableSpec,
        keys_df: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the current rows that match ``keys_df``. See `versions` for the arguments."""
        return _drop_tombstones(
            table, _merge_versions(table, self.versions(table, keys_df, partitions))
        )

    def read(self, table: TableSpec) -> DataFrame:
        """Return all current rows.

        For tables without aggregation, the snapshot is shuffled only if many keys have changed.
        """
        commits = self._live
        snapshot_df = self._scan(table, commits[:1])
        if len(commits) <= 1:
            return _drop_tombstones(table, snapshot_df)
        if table.summed or table.combined:
            return _drop_tombstones(
                table, _merge_versions(table, self._scan(table, commits))
            )
        changes_df = self._scan(table, commits[1:])
        unchanged_df = snapshot_df.join(changes_df, list(table.key), "left_anti")
        return _drop_tombstones(
            table, unchanged_df.unionByName(_merge_versions(table, changes_df))
        )

    def changes(self, table: TableSpec, delivery_name: str) -> DataFrame:
        """Return the rows written by the named delivery, with their ``deleted`` flag."""
        commits = self._commits_named(delivery_name)
        if not commits:
            raise KeyError(
                f"no delivery named {delivery_name!r} in {self._folder.path}"
            )
        return self._scan(table, commits).drop("version")

    @contextmanager
    def deliver(self, name: str) -> Iterator[Transaction]:
        """Open a transaction that commits atomically when the block exits without an error.

        Scratch tables created inside the block are cleaned up on exit.
        """
        if not name or self.has(name):
            raise ValueError(
                f"a delivery needs a name that has not been used, not {name!r}"
            )
        if len(self._live) >= self._max_versions:
            self._fold_newest()
        kind = SNAPSHOT if self.is_empty() else CHANGES
        with short_lived_scratch(self._spark), self._commit(kind, name) as transaction:
            yield transaction

    def _fold_newest(self) -> None:
        """Compact the latest versions, stopping at one that is larger than their combined size.

        This limits write amplification: a row is rewritten only when its version doubles in size.
        """
        commits = self._live
        sizes = [self._folder.size(commit.folder) for commit in commits]
        start = max(0, len(commits) - 2)
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        with self._commit(f"{FOLDED}{commits[start].since}", "") as transaction:
            for table in self._tables:
                merged_df = _merge_versions(table, self._scan(table, commits[start:]))
                transaction.upsert(
                    table,
                    merged_df if start else merged_df.filter("NOT deleted"),
                    "deleted",
                )

    @contextmanager
    def _commit(self, kind: str, name: str) -> Iterator[Transaction]:
        version = self._live[-1].version + 1 if self._live else 1
        commit_dir = f"{version:010d}-{uuid.uuid4().hex[:8]}"
        yield Transaction(name, self._folder / commit_dir, version)
        for table in self._tables:
            self._folder.make(f"{commit_dir}/{table.name}")
        if self.is_empty() and not self._markers("_settings"):
            self._mark("_settings", self._settings)
        commit = CommitMarker(commit_dir, kind, name)
        if name:
            self._mark(_get_attempts_folder(name), commit_dir)
        self._mark(_get_marker_folder(version), ".".join(commit))
        self._live = [
            *(previous for previous in self._live if previous.version < commit.since),
            commit,
        ]

    def _mark(self, directory: str, marker_name: str) -> None:
        self._folder.touch(f"{directory}/{quote(marker_name, safe='')}")

    def _markers(self, directory: str, pattern: str = "[!.]*") -> list[str]:
        paths = self._folder.glob(f"{directory}/{pattern}")
        return [unquote(path.rpartition("/")[2]) for path in paths]

    def _newest_version(
        self, directory: str = "_commits", depth: int = MARKER_DEPTH
    ) -> int:
        """Return the latest committed version, or 0. Failed commits may leave empty directories."""
        names = reversed(self._markers(directory))
        if not depth:
            return next(map(_parse_version, names), 0)
        child_versions = (
            self._newest_version(f"{directory}/{name}", depth - 1) for name in names
        )
        return next(filter(None, child_versions), 0)

    def _commits_at(self, version: int) -> list[CommitMarker]:
        markers = self._markers(_get_marker_folder(version), f"{version:010d}-*")
        return [CommitMarker(*marker.split(".", 2)) for marker in markers]

    def _commits_named(self, delivery_name: str) -> list[CommitMarker]:
        attempted_versions = set(
            map(_parse_version, self._markers(_get_attempts_folder(delivery_name)))
        )
        commits = (
            commit
            for version in attempted_versions
            for commit in self._commits_at(version)
        )
        return [commit for commit in commits if commit.delivery == delivery_name]

    def _live_commits(self) -> list[CommitMarker]:
        commits, version = [], self._newest_version()
        while version > 0:
            (commit,) = self._commits_at(version)
            commits.insert(0, commit)
            version = commit.since - 1
        return commits

    def _scan(
        self,
        table: TableSpec,
        commits: Sequence[CommitMarker],
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        directories = [f"{commit.folder}/{table.name}" for commit in commits]
        if table.partition:
            partition_dirs = (
                path
                for directory in directories
                for path in self._folder.glob(f"{directory}/part=*")
            )
            directories = [
                path
                for path in partition_dirs
                if partitions is None or path.split("=")[-1] in partitions
            ]
        if not directories:
            return empty_table(self._spark, table.stored_schema)
        paths = (self._folder / directory for directory in directories)
        return self._spark.read.schema(table.stored_schema).parquet(*paths)


def _parse_version(name: str) -> int:
    return int(name.partition("-")[0])


def _get_marker_folder(version: int) -> str:
    return "/".join(["_commits", *textwrap.wrap(f"{version:010d}", 2)[:MARKER_DEPTH]])


def _get_attempts_folder(delivery_name: str) -> str:
    return f"_deliveries/{hashlib.sha256(delivery_name.encode()).hexdigest()}"


def _merge_versions(table: TableSpec, versions_df: DataFrame) -> DataFrame:
    if table.summed:
        totals_df = versions_df.groupBy(*table.key).agg(
            F.sum(table.summed).alias(table.summed)
        )
        return totals_df.withColumn("deleted", col(table.summed) == 0)
    if table.combined:
        agg_exprs = (
            expr(aggregate).alias(name) for name, aggregate in table.combined.items()
        )
        return (
            versions_df.groupBy(*table.key)
            .agg(*agg_exprs)
            .withColumn("deleted", lit(False))
        )
    latest_version = F.max("version").over(Window.partitionBy(*table.key))
    return (
        versions_df.withColumn("newest", latest_version)
        .filter("version = newest")
        .drop("newest")
    )


def _drop_tombstones(table: TableSpec, df: DataFrame) -> DataFrame:
    return df.filter("NOT deleted").select(*table.columns)
