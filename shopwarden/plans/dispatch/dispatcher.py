"""Idempotent dispatch that can be interrupted at any point without missing or duplicating a notice.

Writes span several tables and are not transactional. New messages are therefore persisted first, as
one batch, and all other output is derived from that batch. The batch is marked as dispatched only
after all tables are written, and every run also resumes any incomplete earlier batch.

A message's date cell is part of its key, so messages are partitioned by that date's week. A sheet is
deduplicated only against the weeks it contains, and a batch only against its own ledger files.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwarden.functions.text import render_template
from shopwarden.operators.routing import (
    assign_tracking_ids,
    build_messages,
    compute_dispatch_stats,
    rejected_rows,
    route_dispatch,
)
from shopwarden.operators.sheet import get_data_rows, sheet_week
from shopwarden.operators.summaries import DISPATCH_SUMMARY_TEMPLATE, combine_counters
from shopwarden.plans.dispatch.ledgers import LedgerStore
from shopwarden.policy import DEFAULT_DESK, DEFAULT_POLICY, Desk, Policy
from shopwarden.session import run_in_parallel, materialize
from shopwarden.sources import folders
from shopwarden.sources.schemas import (
    MESSAGES,
    OUTBOX,
    REJECTED_ROWS,
    STRING,
    TRACKING,
    Table,
)
from shopwarden.sources.sinks import append, publish, publish_text
from shopwarden.sources.tables import read_folders, union_all

DISPATCHED_MARKER = "_DISPATCHED"


def _sheet_week_partition_filter(sheet: DataFrame) -> Column:
    """Build a partition-pruning filter on `sheet_week`. Collects only one value per week in the sheet."""
    weeks = {
        week
        for (week,) in get_data_rows(sheet).select(sheet_week()).distinct().collect()
    }
    week = F.col("sheet_week")
    return week.isin(*weeks - {None}) | (week.isNull() & F.lit(None in weeks))


@dataclass(frozen=True)
class Dispatcher:
    """Writes ledger and outbox rows from sheets. A separate mail service reads the outbox and sends the emails."""

    ledgers: LedgerStore
    templates: DataFrame
    desk: Desk = DEFAULT_DESK
    policy: Policy = DEFAULT_POLICY

    def __post_init__(self) -> None:
        self.desk.endpoint()

    @property
    def _batches_dir(self) -> str:
        return f"{self.ledgers.folder}/{MESSAGES.name}"

    def _batches(self, marker: str = folders.SUCCESS_MARKER) -> dict[int, str]:
        return folders.versions(self.ledgers.spark, self._batches_dir, marker)

    def _read(self, batch_paths: Iterable[str]) -> DataFrame:
        schema = MESSAGES.extended(**{folders.VERSION_COLUMN: STRING}).schema
        return read_folders(
            self.ledgers.spark, list(batch_paths), schema, basePath=self._batches_dir
        )

    def messages(self) -> DataFrame:
        """Return the accepted messages from all batches."""
        return self._read(self._batches().values())

    def accept(self, sheet: DataFrame, run_at: datetime) -> None:
        """Persist any messages not accepted by an earlier run as a new batch. Their send time is set here."""
        existing_df = (
            self.messages().filter(_sheet_week_partition_filter(sheet))
            if self._batches()
            else self.messages()
        )
        new_df = materialize(
            build_messages(sheet, run_at, self.desk).join(
                existing_df, "tracking_id", "left_anti"
            )
        )
        if not new_df.isEmpty():
            with folders.new_version(
                self.ledgers.spark, self._batches_dir
            ) as batch_path:
                new_df.hint("rebalance", "sheet_week").write.partitionBy(
                    "sheet_week"
                ).parquet(batch_path)

    def _finish_batch(self, batch_id: int, batch_path: str) -> None:
        ledgers = self.ledgers.of_batches(batch_id)
        messages = self._read([batch_path])
        run_in_parallel(
            ledgers.spark,
            lambda: ledgers.append_tracking(messages),
            lambda: ledgers.append_notice_logs(messages),
            lambda: ledgers.append_rejected_addresses(messages),
        )
        # Write the outbox last, so no email is sent before the ledgers can record its opens and responses.
        ledgers.append_outbox(messages, self.templates, self.desk, self.policy)
        folders.write_marker(ledgers.spark, batch_path, DISPATCHED_MARKER)

    def finish(self) -> None:
        """Write the missing output for all incomplete batches, using only persisted data."""
        for batch_id, batch_path in sorted(
            self._batches().items() - self._batches(DISPATCHED_MARKER).items()
        ):
            self._finish_batch(batch_id, batch_path)
        self.ledgers.create_missing()

    def _set_aside(self, sheet: DataFrame) -> None:
        existing_df = self.ledgers.read(REJECTED_ROWS).filter(
            _sheet_week_partition_filter(sheet)
        )
        new_df = materialize(
            rejected_rows(route_dispatch(sheet)).join(
                existing_df, ["row_no", "cells"], "left_anti"
            )
        )
        if not new_df.isEmpty():
            append(
                new_df.hint("rebalance", "sheet_week"),
                self.ledgers.folder,
                REJECTED_ROWS,
                partition_by=["sheet_week"],
            )

    def dispatch(self, sheet: DataFrame, run_at: datetime) -> None:
        """Accept a sheet, complete all pending batches, and quarantine rejected rows with their reasons."""

        def process_messages() -> None:
            self.accept(sheet, run_at)
            self.finish()

        run_in_parallel(
            self.ledgers.spark, process_messages, lambda: self._set_aside(sheet)
        )

    def stored_rows(self, sheet: DataFrame, *tables: Table) -> list[DataFrame]:
        """Return each table's rows for this sheet's messages, reading only the batches that contain them."""
        tracking_ids = (
            assign_tracking_ids(sheet, self.desk).select("tracking_id").distinct()
        )
        batches = self._batches()
        if len(batches) > 1:
            messages = (
                self.messages()
                .filter(_sheet_week_partition_filter(sheet))
                .join(tracking_ids, "tracking_id", "left_semi")
            )
            matching_versions = tuple(
                version
                for (version,) in messages.select(folders.VERSION_COLUMN)
                .distinct()
                .collect()
            )
            batches = [
                batch_id
                for batch_id, batch_path in batches.items()
                if batch_path.endswith(matching_versions)
            ]
        ledgers = self.ledgers.of_batches(*batches)
        return [
            ledgers.read(table).join(tracking_ids, "tracking_id", "left_semi")
            for table in tables
        ]

    def counters(self, sheet: DataFrame) -> DataFrame:
        """Return one row with the sheet's outcome counts and the tracking and outbox row counts for its messages."""
        stored_dfs = zip(
            ["tracking_rows", "outbox_rows"],
            self.stored_rows(sheet, TRACKING, OUTBOX),
            strict=True,
        )
        row_counts = [df.agg(F.count("*").alias(name)) for name, df in stored_dfs]
        return combine_counters(
            compute_dispatch_stats(route_dispatch(sheet)), *row_counts
        )

    def stock(self) -> DataFrame:
        """Return the row count in each table and the recorded send time for every accepted message."""
        stored_dfs = {
            "tracking_rows": self.ledgers.tracking().select("tracking_id", "sent_at"),
            "log_rows": self.ledgers.logs().select("tracking_id"),
            "outbox_rows": self.ledgers.outbox().select("tracking_id"),
        }
        counts = (
            union_all(
                *[df.withColumn(name, F.lit(1)) for name, df in stored_dfs.items()]
            )
            .groupBy("tracking_id")
            .agg(
                *[F.count(name).alias(name) for name in stored_dfs],
                F.min("sent_at").alias("sent_at"),
            )
        )
        messages = self.messages().select("tracking_id", "row_no", "email_type")
        return (
            messages.join(counts, "tracking_id", "left")
            .fillna(0, list(stored_dfs))
            .drop("tracking_id")
        )

    def run(self, sheet: DataFrame, run_at: datetime) -> DataFrame:
        """Dispatch a sheet, publish its counters as a table and a text summary, and return them."""
        self.dispatch(sheet, run_at)
        counters = publish(
            self.counters(sheet), self.ledgers.folder, "dispatch_counters"
        )
        publish_text(
            counters,
            render_template(DISPATCH_SUMMARY_TEMPLATE),
            self.ledgers.folder,
            "dispatch_summary",
        )
        return counters
