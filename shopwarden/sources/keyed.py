"""Merge-on-read upserts on plain Parquet: each change set is written separately, and reads take the latest row per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwarden.functions import alias_columns
from shopwarden.sources import folders
from shopwarden.sources.schemas import BOOLEAN, INT, LONG, Table
from shopwarden.sources.tables import read_folders

# Set this column to true in an upserted row to delete its key from the table.
TOMBSTONE_COLUMN = "withdrawn"

BUCKET_COLUMN = "bucket"
_NUM_BUCKETS = 4096
_BROADCAST_THRESHOLD_BYTES = 32 << 20


def _hash_bucket(key_columns: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*key_columns), F.lit(_NUM_BUCKETS)).cast("int")


def repartition_by_bucket(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add a hash bucket column for the key and rebalance by it, so that each output file contains few buckets."""
    return df.withColumn(BUCKET_COLUMN, _hash_bucket(key_columns)).hint(
        "rebalance", BUCKET_COLUMN
    )


class LookupKeys:
    """Distinct keys to look up in stored tables that may be much larger."""

    def __init__(self, keys_df: DataFrame) -> None:
        self.keys = keys_df.distinct()

    @cached_property
    def _bytes_by_bucket(self) -> dict[int, int]:
        key_bytes = F.octet_length(F.concat_ws("", *self.keys.columns)) + 16 * len(
            self.keys.columns
        )
        return dict(
            self.keys.groupBy(_hash_bucket(self.keys.columns))
            .agg(F.sum(key_bytes))
            .collect()
        )

    def among(self, df: DataFrame) -> DataFrame:
        """Semi-join `df` to these keys. It must have been written with `repartition_by_bucket` on the same columns.

        Predicate pushdown skips Parquet files with no matching bucket. If the keys fit within the broadcast
        threshold, they are broadcast to avoid shuffling the table.
        """
        if not self._bytes_by_bucket:
            return df.limit(0)
        if len(self._bytes_by_bucket) < _NUM_BUCKETS // 4:
            df = df.filter(
                f"{BUCKET_COLUMN} IN ({', '.join(map(str, self._bytes_by_bucket))})"
            )
        should_broadcast = (
            sum(self._bytes_by_bucket.values()) <= _BROADCAST_THRESHOLD_BYTES
        )
        return df.join(
            F.broadcast(self.keys) if should_broadcast else self.keys,
            self.keys.columns,
            "left_semi",
        )


@dataclass(frozen=True)
class KeyedTable:
    """A stored table with one row per key. Lookups use `lookup_key`, which defaults to the full key.

    An upsert writes only the changed rows, under a revision number such as a micro-batch ID. Upserts are
    atomic, and a retry can call `has_revision` to check whether one was committed. Every `compact_after`
    upserts, the table is compacted into a new snapshot if the changes are at least half the current snapshot's size.
    """

    spark: SparkSession
    folder: str
    table: Table
    key: Sequence[str]
    lookup_key: Sequence[str] = ()
    compact_after: int = 16

    def _path(self, subfolder: str) -> str:
        return f"{self.folder}/{self.table.name}/{subfolder}"

    def last_revision(self) -> int | None:
        return max(folders.versions(self.spark, self._path("changes")), default=None)

    def next_revision(self) -> int:
        last = self.last_revision()
        return 0 if last is None else last + 1

    def has_revision(self, revision: int) -> bool:
        return revision < self.next_revision()

    def _live_folders(self) -> tuple[list[str], list[str]]:
        """Return the paths of the latest snapshot, if any, and of the change sets committed after it."""
        snapshots, changes = (
            folders.versions(self.spark, self._path(subfolder))
            for subfolder in ("snapshots", "changes")
        )
        snapshot_revision = max(snapshots, default=-1)
        return [snapshots[snapshot_revision]] if snapshots else [], [
            path for revision, path in changes.items() if revision > snapshot_revision
        ]

    def _stored(self, paths: Sequence[str]) -> DataFrame:
        return read_folders(
            self.spark,
            paths,
            self.table.extended(revision=LONG, withdrawn=BOOLEAN, bucket=INT).schema,
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name
            for name in [*self.table.columns, TOMBSTONE_COLUMN]
            if name not in self.key
        ]
        return df.groupBy(*self.key).agg(
            *[F.max_by(name, "revision").alias(name) for name in value_columns]
        )

    def _current(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        snapshot_paths, change_paths = self._live_folders()
        snapshot_df, changes_df = (
            filter_fn(self._stored(paths)) if paths else self._stored([])
            for paths in (snapshot_paths, change_paths)
        )
        if len(change_paths) > 1:
            changes_df = self._newest(changes_df)
        unchanged_df = snapshot_df.join(changes_df, list(self.key), "left_anti").select(
            self.table.columns
        )
        return (
            changes_df.filter(~F.col(TOMBSTONE_COLUMN))
            .select(self.table.columns)
            .union(unchanged_df)
        )

    def read(self) -> DataFrame:
        return self._current(lambda df: df)

    def rows_for(self, lookup: LookupKeys) -> DataFrame:
        """Return the current rows matching the lookup keys. Other rows are filtered out before the merge."""
        if lookup.keys.columns != list(self.lookup_key or self.key):
            raise ValueError(
                f"{self.table.name} is not looked up by {', '.join(lookup.keys.columns)}"
            )
        return self._current(lookup.among)

    def changed_in(self, revision: int) -> DataFrame:
        """Return the rows inserted or updated in the given revision."""
        paths = folders.versions(
            self.spark, self._path("changes"), number=revision
        ).values()
        return (
            self._stored(list(paths))
            .filter(~F.col(TOMBSTONE_COLUMN))
            .select(self.table.columns)
        )

    def _write(self, df: DataFrame, subfolder: str, revision: int) -> None:
        is_deleted = (
            F.col(TOMBSTONE_COLUMN).eqNullSafe(True)
            if TOMBSTONE_COLUMN in df.columns
            else F.lit(False)
        )
        df = df.select(
            *self.table.columns,
            *alias_columns(
                revision=F.lit(revision).cast("bigint"), withdrawn=is_deleted
            ),
        )
        with folders.new_version(
            self.spark, self._path(subfolder), revision
        ) as version_path:
            repartition_by_bucket(df, self.lookup_key or self.key).write.parquet(
                version_path
            )

    def upsert(self, df: DataFrame, revision: int) -> None:
        """Insert, update or delete one row per key. Revisions must be strictly increasing."""
        if self.has_revision(revision):
            raise ValueError(
                f"{self.table.name} is already at or past revision {revision}"
            )
        self._write(df, "changes", revision)
        snapshot_paths, change_paths = self._live_folders()
        is_compaction_due = len(change_paths) % self.compact_after == 0
        if is_compaction_due and 2 * folders.size(
            self.spark, *change_paths
        ) >= folders.size(self.spark, *snapshot_paths):
            self._write(self.read(), "snapshots", revision)
