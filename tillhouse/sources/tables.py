"""Parquet tables with atomic commits.

Every change is a regular Spark write to a new directory, followed by a small commit file that lists
the directories, or partition directories, that make up the new table version::

    <table>/write_id=00000002-9f2c1a7e/transaction_date=2026-04-15/part-....parquet
    <table>/_commits/00000002/commit.json

Readers use the latest commit, so a job that fails midway leaves the table unchanged. Concurrency is
optimistic: if two jobs prepare the same version, one commits and the other fails. A write may carry
a label (a run, load or batch ID) and is skipped if that label is already committed, which makes
retries idempotent. Files are never deleted, so active readers keep a valid snapshot.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tillhouse.session import cached, create_literal_df
from tillhouse.sources import files

Finding = TypeVar("Finding")

WRITE_ID = "write_id"

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table while this write was in progress."""


class ForeignCheckpointError(RuntimeError):
    """A stream's checkpoint does not match the table's last committed stream ID or batch."""


class Batch(NamedTuple):
    """Commit label for a micro-batch: the stream ID from its checkpoint and the batch ID."""

    stream: str
    number: int


CommitLabel = str | Batch


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    labels: list[str] = field(default_factory=list)
    stream: str | None = None
    batch: int = -1


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table, partitioned by at most one date or integer column.

    Upserts require a ``key``, and a row's key must determine its partition.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    def version(self) -> int:
        """Return the number of commits, or 0 if the table does not exist yet."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def labels(self) -> list[str]:
        """Return the committed string labels, oldest first."""
        return self._last_commit().labels

    def stream(self) -> str | None:
        """Return the ID of the stream that has written to the table, if any."""
        return self._last_commit().stream

    def has(self, label: CommitLabel) -> bool:
        """Check whether ``label`` is committed. A batch must be the stream's latest or next one."""
        return self._includes(self._last_commit(), label)

    def folders(self) -> list[str]:
        """Return the data directories of the current version."""
        return [f"{self.path}/{folder}" for folder in self._last_commit().folders]

    def unused_folders(self) -> list[str]:
        """Return unreferenced data directories from superseded, failed or in-progress writes."""
        active = set(self._last_commit().folders)
        partially_active = {folder.partition("/")[0] for folder in active} - active
        all_folders = []
        for write_dir in files.list_names(self.spark, self.path):
            if write_dir in partially_active:
                partitions = files.list_names(self.spark, f"{self.path}/{write_dir}")
                all_folders += [f"{write_dir}/{partition}" for partition in partitions]
            elif write_dir.startswith(WRITE_ID):
                all_folders.append(write_dir)
        return [
            f"{self.path}/{folder}" for folder in all_folders if folder not in active
        ]

    def size_in_bytes(self) -> int:
        return sum(
            files.get_data_file_stats(self.spark, folder).bytes
            for folder in self.folders()
        )

    def schema(self) -> StructType:
        return self._schema_of(self._last_commit())

    def read(self) -> DataFrame:
        """Read the current snapshot; later commits do not affect the returned DataFrame."""
        return self._rows_of(self._last_commit())

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the table partitions whose values appear in ``df``, pruning all others."""
        latest = self._last_commit()
        return self._rows_of(replace(latest, folders=self._touched(latest, df)))

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if none exists, so it can be read before the first write."""
        if not self.version():
            self._commit(_Commit(version=1, schema=schema.jsonValue()))

    def replace(self, df: DataFrame, label: CommitLabel = "") -> None:
        """Overwrite the table with ``df``."""
        if not self._includes(latest := self._last_commit(), label):
            self._commit(self._write(df, latest, kept=[]), label)

    def append(self, df: DataFrame, label: CommitLabel = "") -> None:
        """Append ``df`` to the table."""
        if not self._includes(latest := self._last_commit(), label):
            self._commit(
                self._write(self._gathered(df), latest, kept=latest.folders), label
            )

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: CommitLabel = "",
    ) -> None:
        """Overwrite the partitions present in ``df`` with ``merge_fn(existing_df, df)``.

        If the table has no data yet, ``df`` is written as is.
        """
        if self._includes(latest := self._last_commit(), label):
            return
        if not latest.folders:
            self._commit(self._write(self._gathered(df), latest, kept=[]), label)
            return
        with cached(df):
            affected_folders = self._touched(latest, df)
            merged_df = merge_fn(
                self._rows_of(replace(latest, folders=affected_folders)), df
            )
            unchanged_folders = sorted(set(latest.folders) - set(affected_folders))
            self._commit(
                self._write(self._gathered(merged_df), latest, unchanged_folders), label
            )

    def upsert(self, df: DataFrame, label: CommitLabel = "") -> None:
        """Insert or replace rows by key. ``df`` must have one row per key."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to match rows on")

        def merge_by_key(target: DataFrame, source: DataFrame) -> DataFrame:
            keys_match = expr(
                " AND ".join(f"stored.{key} <=> newer.{key}" for key in self.key)
            )
            unmatched = target.alias("stored").join(
                source.alias("newer"), keys_match, "left_anti"
            )
            return unmatched.unionByName(source)

        self.merge(df, merge_by_key, label)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        audit: Callable[
            [DataFrame, DataFrame], Finding
        ] = lambda before_df, after_df: None,
    ) -> Finding:
        """Rewrite the table by applying ``transform``, and return the result of ``audit``.

        ``audit`` receives the original and rewritten data before the commit, and can abort the
        commit by raising.
        """
        latest = self._last_commit()
        before_df = self._rows_of(latest)
        commit = self._write(transform(before_df), latest, kept=[])
        audit_result = audit(before_df, self._rows_of(commit))
        self._commit(commit)
        return audit_result

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:08d}/commit.json"

    def _last_commit(self) -> _Commit:
        if not (version := self.version()):
            return _Commit()
        return _Commit(
            **json.loads(files.read_text(self.spark, self._commit_file(version)))
        )

    def _includes(self, commit: _Commit, label: CommitLabel) -> bool:
        if isinstance(label, str):
            return label in commit.labels
        if commit.stream not in (
            None,
            label.stream,
        ) or label.number - commit.batch not in (0, 1):
            last_batch = Batch(commit.stream, commit.batch)
            raise ForeignCheckpointError(
                f"{self.path} is at {last_batch} and cannot take {label}"
            )
        return label.number == commit.batch

    def _schema_of(self, commit: _Commit) -> StructType:
        if not commit.version:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return StructType.fromJson(commit.schema)

    def _rows_of(self, commit: _Commit) -> DataFrame:
        schema = self._schema_of(commit)
        if not commit.folders:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in commit.folders))
        return df.selectExpr(*schema.names)

    def _touched(self, commit: _Commit, df: DataFrame) -> list[str]:
        if not self.partition_by or not commit.folders:
            return commit.folders
        (column,) = self.partition_by
        values = (
            df.select(column).distinct().select(col(column).cast("string")).collect()
        )
        partition_dirs = {f"{column}={value or _NULL_PARTITION}" for (value,) in values}
        return [
            folder
            for folder in commit.folders
            if folder.partition("/")[2] in partition_dirs
        ]

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files and split large partitions across tasks."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _write(self, df: DataFrame, latest: _Commit, kept: list[str]) -> _Commit:
        """Stage ``df`` in a new directory and return the pending commit that would publish it."""
        version = latest.version + 1
        write_dir = f"{WRITE_ID}={version:08d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(
            f"{self.path}/{write_dir}", partitionBy=list(self.partition_by)
        )
        added = [write_dir]
        if self.partition_by:
            partitions = files.list_names(self.spark, f"{self.path}/{write_dir}")
            added = [f"{write_dir}/{partition}" for partition in partitions]
        return replace(
            latest, version=version, folders=kept + added, schema=df.schema.jsonValue()
        )

    def _commit(self, commit: _Commit, label: CommitLabel = "") -> None:
        if isinstance(label, Batch):
            commit = replace(commit, stream=label.stream, batch=label.number)
        elif label:
            commit = replace(commit, labels=[*commit.labels, label])
        commit_json = json.dumps(asdict(commit))
        try:
            files.create_text(
                self.spark, self._commit_file(commit.version), commit_json
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"another job changed {self.path} meanwhile"
            ) from exc
