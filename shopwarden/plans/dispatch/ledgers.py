"""Storage for the tracking ledger, the three notice logs and the outbox."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwarden.operators.ordering import add_row_numbers
from shopwarden.operators.rendering import outbox_rows
from shopwarden.operators.routing import (
    explode_recipients,
    build_log_entries,
    build_tracking_entries,
    get_valid_recipients,
)
from shopwarden.policy import NOTICE_TYPES, Desk, NoticeType, Policy
from shopwarden.session import run_in_parallel
from shopwarden.sources import folders
from shopwarden.sources.schemas import (
    DISPATCH_LOGS,
    LOGS,
    OUTBOX,
    REJECTED_ADDRESSES,
    TRACKING,
    Table,
)
from shopwarden.sources.sinks import append
from shopwarden.sources.tables import (
    empty_table,
    read_ledger,
    read_internal_table,
    require_unmerged,
    union_all,
    union_logs,
)

RECIPIENT_KEY = ["tracking_id", "recipient_pos"]

_BATCH_PREFIX = "batch"
_NON_BATCH_GLOBS = [
    f"{_BATCH_PREFIX[:i]}[^{char}]*" for i, char in enumerate(_BATCH_PREFIX)
]

# Prefix of a log's high-water mark files. The suffix is the highest reserved row number.
_MAX_ROW_MARKER_PREFIX = "_numbered_to_"


@dataclass(frozen=True)
class LedgerStore:
    """Append-only ledger tables. Appends insert only missing rows, so they are idempotent.

    A dispatch names its files by message batch. Each message belongs to at most one batch, so the view returned
    by `of_batches` can skip the files of all other batches, however many weeks they cover.
    A missing table reads as empty and is created by the first append, even if that append has no rows.
    """

    spark: SparkSession
    folder: str
    batches: tuple[int, ...] | None = None

    def __post_init__(self) -> None:
        if self.batches is None:
            require_unmerged(self.spark, self.folder)

    def of_batches(self, *batches: int) -> LedgerStore:
        """Return a view of the given batches' files and all non-batch files. Appends go to the first batch."""
        return replace(self, batches=batches)

    def read(self, table: Table) -> DataFrame:
        if self.batches is None:
            return read_internal_table(self.spark, self.folder, table)
        globs = [
            *[f"{_BATCH_PREFIX}-{batch:08d}-*" for batch in self.batches],
            *_NON_BATCH_GLOBS,
        ]
        df = read_internal_table(
            self.spark, self.folder, table, pathGlobFilter=f"{{{','.join(globs)}}}"
        )
        return df if df.inputFiles() else empty_table(self.spark, table.schema)

    def tracking(self) -> DataFrame:
        return self.read(TRACKING)

    def logs(self) -> DataFrame:
        return union_logs(
            {notice: self.read(log) for notice, log in DISPATCH_LOGS.items()}
        )

    def outbox(self) -> DataFrame:
        return self.read(OUTBOX)

    def _missing(self, df: DataFrame, table: Table, join_keys: list[str]) -> DataFrame:
        return df.join(self.read(table).select(join_keys), join_keys, "left_anti")

    def _append(self, df: DataFrame, table: Table) -> None:
        append(
            df,
            self.folder,
            table,
            file_name=(
                f"{_BATCH_PREFIX}-{self.batches[0]:08d}" if self.batches else "part"
            ),
        )

    def create_missing(self) -> None:
        for table in (TRACKING, *DISPATCH_LOGS.values(), REJECTED_ADDRESSES, OUTBOX):
            if not folders.exists(self.spark, table.path(self.folder)):
                self.of_batches(0)._append(empty_table(self.spark, table.schema), table)

    def adopt_tracking(self, source_dir: str) -> None:
        """Import missing rows from an external tracking ledger."""
        self._append(
            self._missing(
                read_ledger(self.spark, source_dir, TRACKING), TRACKING, ["tracking_id"]
            ),
            TRACKING,
        )

    def adopt_logs(self, source_dir: str) -> None:
        """Take over the rows of the three logs that were kept elsewhere. Do this before the first dispatch.

        They belong to no message, so they are filed as batch 0, which no dispatch opens.
        """

        def import_log(notice: NoticeType) -> None:
            log = DISPATCH_LOGS[notice]
            source_df = union_all(
                empty_table(self.spark, log.schema),
                read_ledger(self.spark, source_dir, LOGS[notice]),
            )
            dispatched_df = self.read(log).dropna(subset="tracking_id")
            if not source_df.join(dispatched_df, "log_row", "left_semi").isEmpty():
                raise ValueError(
                    f"{log.name}: a dispatch has already used row numbers that {source_dir} holds"
                )
            self._take_numbers(log, source_df.agg(F.max("log_row")).first()[0] or 0)
            self.of_batches(0)._append(self._missing(source_df, log, ["log_row"]), log)

        if folders.is_same_path(self.spark, source_dir, self.folder):
            return
        run_in_parallel(
            self.spark, *[partial(import_log, notice) for notice in NOTICE_TYPES]
        )

    def _take_numbers(self, log: Table, max_row: int) -> None:
        folders.write_marker(
            self.spark, log.path(self.folder), f"{_MAX_ROW_MARKER_PREFIX}{max_row}"
        )

    def _last_number(self, log: Table) -> int:
        """Return the highest reserved row number, using markers for batch files and scanning all other files."""
        markers = folders.glob_paths(
            self.spark, f"{log.path(self.folder)}/{_MAX_ROW_MARKER_PREFIX}*"
        )
        non_batch_df = self.of_batches().read(log)
        max_row = (
            non_batch_df.agg(F.max("log_row")).first()[0]
            if non_batch_df.inputFiles()
            else None
        )
        return max(
            [
                max_row or 0,
                *[
                    int(marker.rpartition(_MAX_ROW_MARKER_PREFIX)[2])
                    for marker in markers
                ],
            ]
        )

    def append_tracking(self, messages_df: DataFrame) -> None:
        self._append(
            self._missing(
                build_tracking_entries(messages_df), TRACKING, ["tracking_id"]
            ),
            TRACKING,
        )

    def append_notice_logs(
        self, messages_df: DataFrame, notices: Iterable[NoticeType] = NOTICE_TYPES
    ) -> None:
        """Append one row per valid recipient to its notice type's log, numbered in sheet order after existing rows."""
        logged_df = self.logs().select(RECIPIENT_KEY).dropna()
        missing_df = get_valid_recipients(messages_df.drop("cells")).join(
            logged_df, RECIPIENT_KEY, "left_anti"
        )
        entries_df = add_row_numbers(
            build_log_entries(missing_df),
            ["sent_at", "row_no", *RECIPIENT_KEY],
            "position",
        )
        last_positions = dict(
            entries_df.groupBy("email_type").max("position").collect()
        )

        def append_log(notice: NoticeType) -> None:
            log = DISPATCH_LOGS[notice]
            last_row = self._last_number(log)
            self._take_numbers(log, last_row + last_positions.get(notice.email_type, 0))
            notice_entries_df = entries_df.filter(
                F.col("email_type") == notice.email_type
            )
            self._append(
                notice_entries_df.withColumn("log_row", last_row + F.col("position")),
                log,
            )

        run_in_parallel(
            self.spark, *[partial(append_log, notice) for notice in notices]
        )

    def append_rejected_addresses(self, messages_df: DataFrame) -> None:
        invalid_df = explode_recipients(messages_df).filter(~F.col("is_valid"))
        self._append(
            self._missing(invalid_df, REJECTED_ADDRESSES, RECIPIENT_KEY),
            REJECTED_ADDRESSES,
        )

    def append_outbox(
        self,
        messages_df: DataFrame,
        templates_df: DataFrame,
        desk: Desk,
        policy: Policy,
    ) -> None:
        """Append emails missing from the outbox. Bodies are rendered after the anti join to avoid shuffling them."""
        missing_df = self._missing(
            get_valid_recipients(messages_df), OUTBOX, RECIPIENT_KEY
        )
        self._append(outbox_rows(missing_df, templates_df, desk, policy), OUTBOX)
