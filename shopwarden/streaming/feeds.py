"""File sources for streaming queries."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopwarden.sources import folders
from shopwarden.sources.schemas import TRACKING, Table
from shopwarden.sources.tables import read_internal_table, read_table

DEFAULT_BATCHES = 3


def checkpoint_folder(state_dir: str, name: str) -> str:
    return f"{state_dir}/checkpoints/{name}"


@dataclass(frozen=True)
class FileFeed:
    """A source folder with one append-only subfolder of immutable Parquet files per table.

    `every` is the trigger interval, such as "1 minute". Without it, a query processes the available files and stops.
    The tracking ledger is read from `ledger_dir`, if set.
    """

    folder: str
    files_per_batch: int = 1000
    every: str | None = None
    ledger_dir: str | None = None

    def folder_of(self, table: Table) -> str:
        return self.ledger_dir if self.ledger_dir and table == TRACKING else self.folder

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read a table as a stream. It must be append-only, because a stream cannot retract processed rows."""
        path = table.path(self.folder_of(table))
        if not folders.is_folder(spark, path) or folders.versions(spark, path):
            raise ValueError(
                f"{path} is not a folder that files are only added to, so it cannot be streamed"
            )
        return (
            spark.readStream.schema(table.schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(path)
        )

    def so_far(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the available files as a static DataFrame, validating the schema if there are any."""
        df = read_internal_table(spark, self.folder_of(table), table)
        if df.inputFiles():
            read_table(spark, self.folder_of(table), table)
        return df

    def paced(
        self,
        spark: SparkSession,
        tables: list[Table],
        num_batches: int = DEFAULT_BATCHES,
    ) -> FileFeed:
        """Return a rate-limited copy that splits the existing files into about `num_batches` micro-batches or more."""
        num_files = max(
            1, *[len(self.so_far(spark, table).inputFiles()) for table in tables]
        )
        return replace(
            self,
            files_per_batch=min(
                math.ceil(num_files / num_batches), self.files_per_batch
            ),
        )

    def start(
        self, writer: DataStreamWriter, state_dir: str, name: str
    ) -> StreamingQuery:
        """Start a query, resuming from the checkpoint for `name` if one exists."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", checkpoint_folder(state_dir, name))
            .trigger(**trigger)
            .start()
        )


def drain_feed(
    spark: SparkSession,
    feed: FileFeed,
    tables: list[Table],
    start_query: Callable[[FileFeed], StreamingQuery],
) -> None:
    """Run a query in several micro-batches until all of the tables' available files are processed."""
    start_query(feed.paced(spark, tables)).awaitTermination()
