"""Jobs that read the hand-off sheet without modifying the ledgers."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwarden.functions.dates import report_monday
from shopwarden.functions.ladder import severity_rank
from shopwarden.functions.text import render_template
from shopwarden.operators.ordering import add_row_numbers
from shopwarden.operators.rendering import count_missing_templates, render_notices
from shopwarden.operators.routing import (
    build_messages,
    compute_readiness_counts,
    route_dispatch,
    get_valid_recipients,
)
from shopwarden.operators.sheet import (
    to_sheet,
    get_complete_rows,
    normalize_report,
    short_rows,
    find_suspect_cells,
    with_named_cells,
)
from shopwarden.operators.summaries import READINESS_SUMMARY_TEMPLATE, combine_counters
from shopwarden.policy import (
    DEFAULT_DESK,
    DEFAULT_POLICY,
    DEFAULT_RUN_AT,
    SUSPENSION,
    Desk,
    Policy,
)
from shopwarden.session import run_in_parallel, resolve_output_folder
from shopwarden.sources.report_csv import read_report_csv, write_report_csv
from shopwarden.sources.schemas import REPORT, SHEET, TEMPLATES
from shopwarden.sources.sinks import publish, publish_text
from shopwarden.sources.tables import read_table


def read_sheet(
    spark: SparkSession, data_dir: str, sheet_csv: str | None = None
) -> DataFrame:
    """Read the sheet table in `data_dir`, or the CSV file or folder `sheet_csv` (e.g. an edited export) if given."""
    if sheet_csv is None:
        return read_table(spark, data_dir, SHEET)
    return to_sheet(
        read_report_csv(spark, sheet_csv), F.col("cells"), ["file", "position"]
    )


def report_sheet_import(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet_csv: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    output_dir: str | None = None,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Parse the sheet by position into typed report rows with defaults, and quarantine rows with too few cells."""
    sheet_df = read_sheet(spark, data_dir, sheet_csv)
    folder = resolve_output_folder(spark, output_dir)
    report_df, _ = run_in_parallel(
        spark,
        lambda: publish(
            normalize_report(get_complete_rows(sheet_df), desk.date_at(run_at)),
            folder,
            "imported_report",
        ),
        lambda: publish(short_rows(sheet_df), folder, "short_rows"),
    )
    return report_df


def report_csv_hand_off(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the sheet as CSV and read it back. The round trip preserves cell values and positions."""
    sheet_df = read_table(spark, data_dir, SHEET)
    folder = resolve_output_folder(spark, output_dir)
    csv_path, _ = run_in_parallel(
        spark,
        lambda: write_report_csv(
            get_complete_rows(sheet_df), f"{folder}/report_sheet_csv"
        ),
        lambda: publish(short_rows(sheet_df), folder, "short_rows"),
    )
    return with_named_cells(read_report_csv(spark, csv_path)).select(REPORT.columns)


def dispatch_routing(
    spark: SparkSession, data_dir: str, *, sheet_csv: str | None = None
) -> DataFrame:
    """Dry-run a dispatch and return the routing decision and reason for each sheet row."""
    return route_dispatch(read_sheet(spark, data_dir, sheet_csv)).drop("cells")


def readiness_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet_csv: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Count rows that need a notice, rows without an address, and missing templates before a dispatch."""
    sheet_df = read_sheet(spark, data_dir, sheet_csv)
    folder = resolve_output_folder(spark, output_dir)
    counts_df = combine_counters(
        compute_readiness_counts(sheet_df),
        count_missing_templates(read_table(spark, data_dir, TEMPLATES)),
    )
    audit_df = publish(counts_df, folder, "readiness")
    publish_text(
        audit_df,
        render_template(READINESS_SUMMARY_TEMPLATE),
        folder,
        "readiness_summary",
    )
    return audit_df


def sheet_edit_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet_csv: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    desk: Desk = DEFAULT_DESK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find cells that were likely corrupted by editing but that a dispatch would silently accept.

    An unparseable number would be sent as 0, a row from another week would be sent as if it were new, and
    an action is sent whether or not the row's streaks justify it.
    """
    complete_df = get_complete_rows(read_sheet(spark, data_dir, sheet_csv))
    return find_suspect_cells(complete_df, report_monday(desk.date_at(run_at)), policy)


def mail_quota_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    daily_quota: int = 100,
    sheet_csv: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Assign each of the sheet's emails a send date within the mail service's daily quota, most severe first.

    `after_suspension` flags suspension notices that would be sent after the suspension date they announce.
    """
    if daily_quota < 1:
        raise ValueError("the daily quota must allow at least one mail")
    messages_df = build_messages(read_sheet(spark, data_dir, sheet_csv), run_at, desk)
    emails_df = get_valid_recipients(messages_df).select(
        "row_no", "recipient_pos", "email_type", "recipient"
    )
    queue_df = add_row_numbers(
        emails_df,
        [severity_rank("email_type").desc(), "row_no", "recipient_pos"],
        "send_no",
    )
    delay_days = ((F.col("send_no") - 1) / daily_quota).cast("int")
    send_date = F.date_add(F.lit(desk.date_at(run_at)), delay_days)
    suspension_date = desk.date_at(
        run_at + timedelta(hours=desk.suspension_starts_hours)
    )
    is_after_suspension = (F.col("email_type") == SUSPENSION.email_type) & (
        send_date > suspension_date
    )
    return queue_df.withColumns(
        {"send_date": send_date, "after_suspension": is_after_suspension}
    )


def notice_html_bodies(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet_csv: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    desk: Desk = DEFAULT_DESK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Render each message's HTML for proofreading. The tracking pixel is omitted so previews don't count as opens."""
    messages_df = build_messages(read_sheet(spark, data_dir, sheet_csv), run_at, desk)
    rendered_df = render_notices(
        messages_df, read_table(spark, data_dir, TEMPLATES), desk, policy
    )
    return rendered_df.select("row_no", "issue_variant", "html_body")
