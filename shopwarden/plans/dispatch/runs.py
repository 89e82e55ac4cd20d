"""Idempotent jobs that write to a ledger folder."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwarden.operators.rendering import pixel_url
from shopwarden.operators.report import format_report_cells, report_sort_keys
from shopwarden.operators.routing import build_messages
from shopwarden.operators.sheet import to_sheet
from shopwarden.plans.dispatch.dispatcher import Dispatcher
from shopwarden.plans.dispatch.ledgers import LedgerStore
from shopwarden.plans.dispatch.sheets import read_sheet
from shopwarden.plans.escalation.this_week import weekly_quality_report
from shopwarden.policy import (
    DEFAULT_DESK,
    DEFAULT_POLICY,
    DEFAULT_RUN_AT,
    DEFAULT_RUN_DATE,
    Desk,
    Policy,
)
from shopwarden.session import resolve_output_folder
from shopwarden.sources.schemas import LOG_SCHEMA, OUTBOX, TEMPLATES, TRACKING
from shopwarden.sources.tables import read_table

DEFAULT_MONDAY_RUN = datetime.combine(DEFAULT_RUN_DATE, time(), timezone.utc)


def create_dispatcher(
    spark: SparkSession,
    data_dir: str,
    ledger_dir: str | None,
    desk: Desk = DEFAULT_DESK,
    policy: Policy = DEFAULT_POLICY,
) -> Dispatcher:
    """Create a dispatcher that reads templates from `data_dir` and writes to `ledger_dir`."""
    ledgers = LedgerStore(spark, resolve_output_folder(spark, ledger_dir))
    return Dispatcher(ledgers, read_table(spark, data_dir, TEMPLATES), desk, policy)


def notice_dispatch_run(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet_csv: str | None = None,
    ledger_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    desk: Desk = DEFAULT_DESK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the weekly dispatch: write ledger and outbox rows from the hand-off sheet, and return the counters."""
    dispatcher = create_dispatcher(spark, data_dir, ledger_dir, desk, policy)
    return dispatcher.run(read_sheet(spark, data_dir, sheet_csv), run_at)


def notice_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet_csv: str | None = None,
    ledger_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    desk: Desk = DEFAULT_DESK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Dispatch the sheet and return its outbox emails, one per valid recipient, without the HTML body."""
    dispatcher = create_dispatcher(spark, data_dir, ledger_dir, desk, policy)
    sheet_df = read_sheet(spark, data_dir, sheet_csv)
    dispatcher.dispatch(sheet_df, run_at)
    (emails_df,) = dispatcher.stored_rows(sheet_df, OUTBOX)
    return emails_df.select(
        "row_no",
        "recipient_pos",
        "recipient",
        "subject",
        "text_body",
        "sender_name",
        "reply_to",
        "tracking_id",
    )


def weekly_run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = DEFAULT_MONDAY_RUN,
    start_date: date | None = None,
    market: str | None = None,
    output_dir: str | None = None,
    desk: Desk = DEFAULT_DESK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the full weekly pipeline: score sellers, publish and dispatch the report, and return the recipients.

    The report week is determined by the date of `run_at` in the desk's time zone.
    """
    folder = resolve_output_folder(spark, output_dir)
    policy = policy.scoped(market, start_date)
    dispatcher = create_dispatcher(spark, data_dir, folder, desk, policy)
    run_date = desk.date_at(run_at)
    report_df = weekly_quality_report(
        spark, data_dir, run_date=run_date, output_dir=folder, policy=policy
    )
    sheet_df = to_sheet(report_df, F.array(*format_report_cells()), report_sort_keys())
    dispatcher.run(sheet_df, run_at)
    (emails_df,) = dispatcher.stored_rows(sheet_df, OUTBOX)
    return emails_df.select(
        "seller_id", "email_type", "email", "recipient_pos", "recipient"
    )


def resume_dispatch(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger_dir: str,
    desk: Desk = DEFAULT_DESK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Resume an interrupted dispatch without its sheet, and return stored row counts for all messages."""
    dispatcher = create_dispatcher(spark, data_dir, ledger_dir, desk, policy)
    dispatcher.finish()
    return dispatcher.stock()


def tracking_ledger_append(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet_csv: str | None = None,
    ledger_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Import the existing tracking ledger, append the sheet's messages, and return their tracking rows."""
    pixel_url_col = pixel_url("tracking_id", desk).alias("pixel_url")
    ledgers = LedgerStore(spark, resolve_output_folder(spark, ledger_dir))
    messages_df = build_messages(read_sheet(spark, data_dir, sheet_csv), run_at, desk)
    ledgers.adopt_tracking(data_dir)
    ledgers.append_tracking(messages_df)
    appended_df = ledgers.tracking().join(
        messages_df.select("tracking_id", "row_no"), "tracking_id"
    )
    return appended_df.select("row_no", *TRACKING.columns, pixel_url_col)


def notice_log_append(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet_csv: str | None = None,
    ledger_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Import the existing logs, append a row per valid recipient of the sheet's messages, and return those rows."""
    ledgers = LedgerStore(spark, resolve_output_folder(spark, ledger_dir))
    messages_df = build_messages(read_sheet(spark, data_dir, sheet_csv), run_at, desk)
    ledgers.adopt_logs(data_dir)
    ledgers.append_notice_logs(messages_df)
    appended_df = ledgers.logs().join(
        messages_df.select("tracking_id", "row_no"), "tracking_id"
    )
    return appended_df.select(
        "row_no", "recipient_pos", "email_type", *LOG_SCHEMA.fieldNames()
    )
