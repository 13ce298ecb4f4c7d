"""Versioned Parquet tables with atomic, crash-safe writes.

Every write goes to a new subfolder named ``<version>-<kind>-<attempt>`` and is committed only once
Spark writes its ``_SUCCESS`` marker. Readers therefore never see a partial write, a job can read
a table while writing its next version, and no files are ever overwritten or deleted.
Each table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Collection, Iterator, Sequence, Set
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leasewatch.operators.joins import lookup_join

# Names sort by version, and a full snapshot sorts after the delta that it includes.
_COMMIT_NAME_PATTERN = re.compile(r"(\d+)-(change|full)-[0-9a-f]+")


class _Commit(NamedTuple):
    version: int
    is_full: bool
    path: str


def overwrite_table(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in ``folder`` with ``df`` and return the rows read back from storage."""
    spark = df.sparkSession
    commit = _write(df, folder, _next_version(spark, folder), is_full=True)
    return _read(spark, [commit], df.schema)


def load_table(
    spark: SparkSession, folder: str, schema: str | None = None
) -> DataFrame:
    """Read the latest snapshot in ``folder``. With a ``schema``, a missing table reads as empty."""
    commits = _list_active_commits(spark, folder)
    if commits and not commits[0].is_full:
        raise ValueError(
            f"{folder} holds changes; read it as a KeyedTable or a BatchLog"
        )
    if schema is not None:
        return _read(spark, commits, StructType.fromDDL(schema))
    if not commits:
        raise FileNotFoundError(f"No table has been stored in {folder}")
    return spark.read.parquet(commits[0].path)


class HashPartitioner(NamedTuple):
    """Partitions Parquet files by the hash of one column, so lookups can prune partitions."""

    column: str
    count: int

    @property
    def name(self) -> str:
        return f"bucket_of_{self.count}"

    def number(self) -> Column:
        return F.pmod(F.xxhash64(self.column), F.lit(self.count)).alias(self.name)

    def touched_by(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that rows in ``df`` hash to (at most ``count``)."""
        bucket_ids = df.select(self.number()).distinct().collect()
        return {f"{self.name}={bucket_id}" for (bucket_id,) in bucket_ids}


@dataclass(frozen=True)
class BatchLog:
    """An append-only table that can be read by streaming batch ID."""

    spark: SparkSession
    folder: str
    schema: str
    buckets: HashPartitioner | None = None

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping it if it is already committed."""
        if _next_version(self.spark, self.folder) <= batch_id:
            _write(df, self.folder, batch_id, is_full=False, buckets=self.buckets)

    def read(
        self, batch_ids: Collection[int], partitions: Set[str] | None = None
    ) -> DataFrame:
        """Read only the files of the given batches, optionally limited to ``partitions``."""
        commits = list(_iter_commits(self.spark, self.folder, batch_ids))
        return _read(self.spark, commits, StructType.fromDDL(self.schema), partitions)

    def read_named_in(
        self, batch_ids: DataFrame, partitions: Set[str] | None = None
    ) -> DataFrame:
        """Read the batches listed in a single-column DataFrame, ignoring duplicate IDs."""
        return self.read(
            {batch_id for (batch_id,) in batch_ids.distinct().collect()}, partitions
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which an upsert replaces all rows for the affected keys.

    An upsert writes only the changed keys, so its cost scales with the delta. Readers merge the
    deltas into the latest snapshot. After ``max_changes`` deltas, the table is compacted into a
    new snapshot. The ``buckets`` column must be one of the keys.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    max_changes: int = 16
    buckets: HashPartitioner | None = None

    def read(self, partitions: Set[str] | None = None) -> DataFrame:
        """Read current rows, optionally limited to ``partitions``. Empty before the first write."""
        return self._current(partitions).drop("_version", "_cleared")

    def next_version(self) -> int:
        """Return the version of the next write, starting at 0."""
        return _next_version(self.spark, self.folder)

    def has_version(self, version: int) -> bool:
        """Return whether the table has reached ``version``, as when a stream replays a batch."""
        return self.next_version() > version

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        version = self.next_version()
        self._write(
            _with_version_columns(df, self._columns(), version), version, is_full=True
        )

    def upsert(
        self,
        df: DataFrame,
        cleared: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Replace the rows for every key in ``df``, and delete keys found only in ``cleared``.

        Streaming jobs pass the batch ID as ``version`` so they can detect replayed batches.
        """
        active_commits = _list_active_commits(self.spark, self.folder)
        if version is None:
            version = active_commits[0].version + 1 if active_commits else 0
        delta = _with_version_columns(df, self._columns(), version)
        if active_commits and cleared is not None:
            tombstones = _with_version_columns(
                cleared, self.keys, version, cleared=True
            )
            delta = delta.unionByName(tombstones, allowMissingColumns=True)
        self._write(delta, version, is_full=not active_commits)
        if len(active_commits) >= self.max_changes:
            self._write(self._current(), version, is_full=True)

    def _write(self, df: DataFrame, version: int, is_full: bool) -> None:
        _write(df, self.folder, version, is_full, self.buckets)

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _current(self, partitions: Set[str] | None = None) -> DataFrame:
        schema = StructType.fromDDL(f"{self.schema}, _version bigint, _cleared boolean")
        active_commits = _list_active_commits(self.spark, self.folder)
        df = _read(self.spark, active_commits, schema, partitions)
        if len(active_commits) < 2:
            return df
        deltas = _read(self.spark, active_commits[:-1], schema, partitions)
        latest_versions = deltas.groupBy(*self.keys).agg(
            F.max("_version").alias("_newest")
        )
        is_current = (F.col("_version") == F.coalesce("_newest", "_version")) & ~F.col(
            "_cleared"
        )
        return (
            lookup_join(df, latest_versions, self.keys, "left")
            .filter(is_current)
            .drop("_newest")
        )


def list_superseded_folders(spark: SparkSession, folder: str) -> list[str]:
    """List superseded commit folders, which a retention policy may delete once no longer read."""
    commits = _iter_commits(spark, folder)
    for commit in commits:
        if commit.is_full:
            break
    return [commit.path for commit in commits]


def _with_version_columns(
    df: DataFrame, columns: Sequence[str], version: int, cleared: bool = False
) -> DataFrame:
    metadata = F.lit(version).cast("bigint").alias("_version"), F.lit(cleared).alias(
        "_cleared"
    )
    return df.select(*columns, *metadata)


def _resolve_filesystem(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path``. Works for any store Spark can write to."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    file_system, root = _resolve_filesystem(spark, folder)
    entries = file_system.listStatus(root) if file_system.exists(root) else ()
    return [entry.getPath().getName() for entry in entries]


def _iter_commits(
    spark: SparkSession, folder: str, versions: Collection[int] | None = None
) -> Iterator[_Commit]:
    """Yield successful commits, newest first, optionally limited to ``versions``."""
    for name in sorted(_list_entry_names(spark, folder), reverse=True):
        match = _COMMIT_NAME_PATTERN.fullmatch(name)
        if match and (versions is None or int(match[1]) in versions):
            file_system, success_marker = _resolve_filesystem(
                spark, f"{folder}/{name}/_SUCCESS"
            )
            if file_system.exists(success_marker):
                yield _Commit(int(match[1]), match[2] == "full", f"{folder}/{name}")


def _list_active_commits(spark: SparkSession, folder: str) -> list[_Commit]:
    """List the latest snapshot and all subsequent deltas, newest first."""
    active_commits = []
    for commit in _iter_commits(spark, folder):
        active_commits.append(commit)
        if commit.is_full:
            break
    return active_commits


def _next_version(spark: SparkSession, folder: str) -> int:
    latest_commit = next(_iter_commits(spark, folder), None)
    return latest_commit.version + 1 if latest_commit else 0


def _read(
    spark: SparkSession,
    commits: Sequence[_Commit],
    schema: StructType,
    partitions: Set[str] | None = None,
) -> DataFrame:
    paths = [commit.path for commit in commits]
    if partitions is not None:
        entries = [
            (path, name) for path in paths for name in _list_entry_names(spark, path)
        ]
        names = {
            name for _, name in entries if not name.startswith(("_", "."))
        } | partitions
        if len({name.partition("=")[0] for name in names}) > 1:
            raise ValueError(f"{paths[0]} was written with another number of buckets")
        paths = [f"{path}/{name}" for path, name in entries if name in partitions]
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def _write(
    df: DataFrame,
    folder: str,
    version: int,
    is_full: bool,
    buckets: HashPartitioner | None = None,
) -> _Commit:
    path = (
        f"{folder}/{version:010d}-{'full' if is_full else 'change'}-{uuid.uuid4().hex}"
    )
    writer = df.write
    if buckets:
        # Rebalance to write one file per small bucket and split large buckets across tasks.
        bucketed_df = df.select("*", buckets.number()).hint("rebalance", buckets.name)
        writer = bucketed_df.write.partitionBy(buckets.name)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
        path
    )
    return _Commit(version, is_full, path)
