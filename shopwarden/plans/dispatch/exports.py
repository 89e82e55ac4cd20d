"""Dispatch notices directly from user-submitted CSV exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwarden.functions import alias_columns
from shopwarden.operators.csv_records import (
    BROKEN_FILE,
    HEADER_RECORD,
    parse_record_cells,
    split_records,
)
from shopwarden.operators.ordering import add_row_numbers
from shopwarden.operators.routing import (
    assign_tracking_ids,
    is_rejected_row,
    route_dispatch,
)
from shopwarden.operators.sheet import HEADER_ROW
from shopwarden.plans.dispatch.runs import create_dispatcher
from shopwarden.policy import DEFAULT_DESK, DEFAULT_POLICY, DEFAULT_RUN_AT, Desk, Policy
from shopwarden.session import run_in_parallel, stored
from shopwarden.sources.schemas import CSV_FILES, OUTBOX, REPORT, SHEET
from shopwarden.sources.sinks import publish
from shopwarden.sources.tables import read_table

BAD_FILE = "bad_file"


def _read_csv_files(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read a directory into one row per file, assigning `file_id` from 1 in path order."""
    files = spark.read.format("binaryFile").load(csv_dir)
    file_ids = add_row_numbers(files.select("path"), ["path"], "file_id")
    return files.join(file_ids, "path").select(
        "file_id", F.col("content").cast("string")
    )


def report_csv_dispatch(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    ledger_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    desk: Desk = DEFAULT_DESK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Dispatch all submitted CSV files as one sheet and return the outcome of each record.

    Files are read from `csv_dir` if given, otherwise from the `report_csv_files` table. A message's outbox
    recipients are listed on its first record. Files with malformed quoting and invalid records are written to
    `rejected_records` with a reason and do not fail the run.

    Each file is split into records by a single task. Cells are parsed only after the records are repartitioned.
    """
    dispatcher = create_dispatcher(spark, data_dir, ledger_dir, desk, policy)
    files = (
        read_table(spark, data_dir, CSV_FILES)
        if csv_dir is None
        else _read_csv_files(spark, csv_dir)
    )
    record_key = ["file_id", "record_no"]
    numbered_df = add_row_numbers(
        stored(split_records(files).filter(F.col("record_no") != HEADER_RECORD)),
        record_key,
        "row_no",
    )
    records = stored(
        numbered_df.select(
            *record_key,
            *alias_columns(
                row_no=F.col("row_no") + HEADER_ROW, cells=parse_record_cells("record")
            ),
        )
    )
    is_malformed_file = F.col("record_no") == BROKEN_FILE
    sheet = records.filter(~is_malformed_file).select(SHEET.columns)
    routed_df = route_dispatch(records).withColumn(
        "outcome", F.when(is_malformed_file, BAD_FILE).otherwise(F.col("outcome"))
    )
    reason = F.coalesce("reason", "outcome").alias("reason")
    rejected_df = routed_df.filter(is_malformed_file | is_rejected_row()).select(
        *record_key, "cells", reason
    )
    run_in_parallel(
        spark,
        lambda: dispatcher.run(sheet, run_at),
        lambda: publish(rejected_df, dispatcher.ledgers.folder, "rejected_records"),
    )

    (outbox,) = dispatcher.stored_rows(sheet, OUTBOX)
    sorted_recipients = F.sort_array(
        F.collect_list(F.struct("recipient_pos", "recipient"))
    )["recipient"]
    first_rows = (
        assign_tracking_ids(sheet, desk)
        .groupBy("tracking_id")
        .agg(F.min("row_no").alias("row_no"))
    )
    recipients_df = (
        outbox.groupBy("tracking_id")
        .agg(sorted_recipients.alias("mailed"))
        .join(first_rows, "tracking_id")
    )
    seller_columns = [
        F.get("cells", REPORT.columns.index(name)).alias(name)
        for name in ("seller_id", "seller_name")
    ]
    recipients = F.coalesce("mailed", F.array()).alias("recipients")
    return routed_df.join(recipients_df, "row_no", "left").select(
        *record_key, *seller_columns, "outcome", recipients
    )
