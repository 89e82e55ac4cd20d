"""Match incoming events against a ledger and pass the accepted ones to a downstream aggregation query.

Matching is a stateless stream-static join, so adaptive query execution can split skewed message or seller keys, which
it cannot do in a stateful query. Spark's file sink stores each event's outcome exactly once. Aggregates and quarantine
both derive from that output, so they stay consistent even if the ledger grows between a stop and a batch replay.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DataType

from shopwarden.operators.requests import filter_accepted, filter_rejected
from shopwarden.plans.followup.journals import is_retryable
from shopwarden.sources import folders
from shopwarden.sources.schemas import STRING, Table
from shopwarden.sources.sinks import append
from shopwarden.sources.tables import read_internal_table
from shopwarden.streaming.feeds import FileFeed

MatchFunction = Callable[[DataFrame], DataFrame]


class ChainedQueries(NamedTuple):
    """A matching query and the aggregation query that reads its output."""

    matching: StreamingQuery
    tallying: StreamingQuery


@dataclass(frozen=True)
class EventIngestor:
    """Ingests one type of `events`, keyed by `event_id`. Matching adds the `looked_up` columns and `outcome`."""

    spark: SparkSession
    state_dir: str
    events: Table
    event_id: str
    looked_up: Mapping[str, DataType]

    @property
    def _matched(self) -> Table:
        return Table(f"matched_{self.events.name}", self.events.schema).extended(
            **self.looked_up, outcome=STRING
        )

    @property
    def _retried(self) -> Table:
        return Table(f"retried_{self.events.name}", self.events.schema)

    def _rejects(self) -> DataFrame:
        return filter_rejected(
            read_internal_table(self.spark, self.state_dir, self._matched)
        ).select(*self.events.columns, "outcome")

    def _waiting(self) -> DataFrame:
        retried_df = read_internal_table(self.spark, self.state_dir, self._retried)
        return (
            self._rejects()
            .filter(is_retryable())
            .join(retried_df, self.event_id, "left_anti")
        )

    def quarantine(self) -> DataFrame:
        """Return the events that have not been applied, with the rejection reason in `outcome`."""
        return self._rejects().filter(~is_retryable()).unionByName(self._waiting())

    def _retry(self, match_events: MatchFunction) -> None:
        """Requeue events that were rejected for a missing ledger row, if that row now exists."""
        folders.make_folder(self.spark, self._retried.path(self.state_dir))
        pending_df = self._waiting().drop("outcome")
        if (
            not pending_df.isEmpty()
            and not (
                resolved_df := match_events(pending_df).filter(~is_retryable())
            ).isEmpty()
        ):
            append(resolved_df, self.state_dir, self._retried)

    def follow(
        self,
        feed: FileFeed,
        events_df: DataFrame,
        match_events: MatchFunction,
        build_writer: Callable[..., DataStreamWriter],
    ) -> ChainedQueries:
        """Start the matching query on `events_df` and the aggregation that `build_writer` defines on accepted events.

        If the feed has no trigger interval, this blocks until the matching query finishes.
        """
        self._retry(match_events)
        internal_feed = replace(
            feed, folder=self.state_dir, files_per_batch=FileFeed.files_per_batch
        )
        matched_df = match_events(
            events_df.unionByName(internal_feed.read(self.spark, self._retried))
        ).select(self._matched.columns)
        writer = matched_df.writeStream.format("parquet").option(
            "path", self._matched.path(self.state_dir)
        )
        matching_query = feed.start(
            writer.partitionBy("outcome"), self.state_dir, self._matched.name
        )
        if not feed.every:
            matching_query.awaitTermination()
            internal_feed = internal_feed.paced(self.spark, [self._matched])
        accepted_df = filter_accepted(internal_feed.read(self.spark, self._matched))
        return ChainedQueries(
            matching_query,
            internal_feed.start(
                build_writer(accepted_df), self.state_dir, f"tallied_{self.events.name}"
            ),
        )
