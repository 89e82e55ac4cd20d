"""Journals of open and status update outcomes, persisted so that merges can run incrementally."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwarden.operators.opens import UNKNOWN_ID, merge_open_counts, aggregate_opens
from shopwarden.operators.requests import APPLIED, filter_accepted
from shopwarden.operators.responses import (
    RESPONSE_FIELDS,
    NOTICE_KEY,
    TYPE_NOT_SENT,
    UNKNOWN_SELLER,
    with_response_fields,
    aggregate_responses,
)
from shopwarden.session import run_in_parallel
from shopwarden.sources.keyed import TOMBSTONE_COLUMN, KeyedTable, LookupKeys
from shopwarden.sources.schemas import (
    BOOLEAN,
    TIMESTAMP,
    LONG,
    REQUESTS,
    STRING,
    Table,
    build_schema,
)
from shopwarden.sources.tables import union_all


def is_retryable() -> Column:
    """Return whether an event failed only because of a missing ledger row, which a later dispatch may add."""
    return F.col("outcome").isin(UNKNOWN_ID, UNKNOWN_SELLER, TYPE_NOT_SENT)


def compute_quarantine_changes(outcomes: DataFrame) -> DataFrame:
    """Compare `outcome` with `earlier_outcome`; return new or changed rejects and tombstones for those now applied."""
    has_changed = F.col("outcome") != F.coalesce("earlier_outcome", F.lit(APPLIED))
    return outcomes.filter(has_changed).withColumn(
        TOMBSTONE_COLUMN, F.col("outcome") == APPLIED
    )


@dataclass(frozen=True)
class EventJournal:
    """Store of per-event outcomes, a quarantine of rejected events and aggregates of applied events.

    A merge first writes its outcomes as a single revision. The other two tables are derived from that
    revision alone, so the next merge can complete an interrupted one.
    """

    outcomes: KeyedTable
    quarantine: KeyedTable
    tallies: KeyedTable
    fold: Callable[[DataFrame, DataFrame], DataFrame]

    def outcomes_of(self, events: DataFrame) -> DataFrame:
        return self.outcomes.rows_for(LookupKeys(events.select(*self.outcomes.key)))

    def merge(
        self, events: DataFrame, match_events: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Match new events and retryable quarantined events against the ledger, and upsert changed outcomes."""
        self._catch_up()
        new_events = events.join(
            self.outcomes_of(events), list(self.outcomes.key), "left_anti"
        )
        retryable_events = self.quarantine.read().filter(is_retryable())
        match_results = match_events(
            union_all(
                new_events,
                retryable_events.select(
                    *events.columns, F.col("outcome").alias("earlier_outcome")
                ),
            )
        )
        self.outcomes.upsert(
            match_results.filter("outcome IS DISTINCT FROM earlier_outcome"),
            self.outcomes.next_revision(),
        )
        self._catch_up()

    def _catch_up(self) -> None:
        revision = self.outcomes.last_revision()

        def update_quarantine() -> None:
            if not self.quarantine.has_revision(revision):
                self.quarantine.upsert(
                    compute_quarantine_changes(self.outcomes.changed_in(revision)),
                    revision,
                )

        def update_aggregates() -> None:
            if not self.tallies.has_revision(revision):
                applied_events = filter_accepted(self.outcomes.changed_in(revision))
                previous_aggregates = self.tallies.rows_for(
                    LookupKeys(applied_events.select(*self.tallies.lookup_key))
                )
                self.tallies.upsert(
                    self.fold(applied_events, previous_aggregates), revision
                )

        if revision is not None:
            run_in_parallel(self.outcomes.spark, update_quarantine, update_aggregates)


def get_opens_journal(spark: SparkSession, folder: str) -> EventJournal:
    event_schema = build_schema(
        request_id=LONG, ts=TIMESTAMP, tracking_id=STRING, outcome=STRING
    )
    aggregates_table = Table(
        "open_tallies", build_schema(tracking_id=STRING, first_hit=TIMESTAMP, hits=LONG)
    )
    return EventJournal(
        KeyedTable(
            spark,
            folder,
            Table("open_outcomes", event_schema).extended(earlier_outcome=STRING),
            ["request_id"],
        ),
        KeyedTable(
            spark, folder, Table("rejected_opens", event_schema), ["request_id"]
        ),
        KeyedTable(
            spark, folder, aggregates_table, ["tracking_id"], lookup_key=["tracking_id"]
        ),
        lambda applied, previous: merge_open_counts(aggregate_opens(applied), previous),
    )


def get_updates_journal(spark: SparkSession, folder: str) -> EventJournal:
    """Return the status update journal.

    Link and staff responses are aggregated separately to preserve the latest staff update.
    """
    string_fields = dict.fromkeys(
        ["seller_id", "email_type", "status", "notes"], STRING
    )
    event_schema = build_schema(
        by_staff=BOOLEAN,
        update_id=LONG,
        ts=TIMESTAMP,
        **string_fields,
        log_row=LONG,
        outcome=STRING,
    )
    aggregates_table = Table(
        "update_tallies",
        build_schema(
            email_type=STRING, log_row=LONG, by_staff=BOOLEAN, **RESPONSE_FIELDS
        ),
    )
    event_key = ["by_staff", "update_id"]
    aggregate_key = [*NOTICE_KEY, "by_staff"]
    return EventJournal(
        KeyedTable(
            spark,
            folder,
            Table("update_outcomes", event_schema).extended(earlier_outcome=STRING),
            event_key,
        ),
        KeyedTable(spark, folder, Table("rejected_updates", event_schema), event_key),
        KeyedTable(
            spark, folder, aggregates_table, aggregate_key, lookup_key=NOTICE_KEY
        ),
        lambda applied, previous: aggregate_responses(
            union_all(with_response_fields(applied), previous), aggregate_key
        ),
    )


def rejected_requests(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the quarantine table of rejected requests, with their parameters and outcome."""
    table = Table("rejected_requests", REQUESTS.schema).extended(
        kind=STRING, outcome=STRING
    )
    return KeyedTable(spark, folder, table, ["request_id"])
