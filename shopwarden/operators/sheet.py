"""Build, parse and validate the hand-off sheet: numbered rows of text cells that may be edited manually."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwarden.functions import ColumnLike, column, first_match, record
from shopwarden.functions.dates import week_monday
from shopwarden.functions.ladder import notice_due
from shopwarden.functions.numbers import format_percent, plain_decimal, plain_integer
from shopwarden.functions.text import default_if_empty
from shopwarden.operators.ordering import add_row_numbers
from shopwarden.policy import NO_ACTION, Policy
from shopwarden.sources.schemas import REPORT, REPORT_METRICS

HEADER_ROW = 1


def has_all_columns() -> Column:
    return F.size("cells") >= len(REPORT.columns)


def cell(name: str) -> Column:
    """Return the cell at the named report column's position, or '' if it is null or missing."""
    return F.expr(f"coalesce(get(cells, {REPORT.columns.index(name)}), '')")


def with_named_cells(df: DataFrame) -> DataFrame:
    """Add the 20 report columns as strings, by position. Null or missing cells become ''; values are not trimmed."""
    return df.selectExpr(
        "*",
        *[
            f"coalesce(get(cells, {i}), '') AS {name}"
            for i, name in enumerate(REPORT.columns)
        ],
    )


def get_data_rows(sheet: DataFrame) -> DataFrame:
    """Return all non-header rows, including incomplete ones, with the report columns added."""
    return with_named_cells(sheet.filter(F.col("row_no") != HEADER_ROW))


def get_complete_rows(sheet: DataFrame) -> DataFrame:
    return get_data_rows(sheet).filter(has_all_columns())


def short_rows(sheet: DataFrame) -> DataFrame:
    """Return rows with too few cells. They cannot be mapped by position because any cell could be missing."""
    return get_data_rows(sheet).filter(~has_all_columns()).select("row_no", "cells")


def to_sheet(df: DataFrame, cells: Column, order_by: Sequence[ColumnLike]) -> DataFrame:
    """Convert rows to the sheet schema, numbering them in `order_by` order starting after the header."""
    numbered_df = add_row_numbers(df, order_by, "row_no")
    return numbered_df.select(
        (F.col("row_no") + HEADER_ROW).alias("row_no"), cells.alias("cells")
    )


def _parse_iso_date(text: ColumnLike) -> Column:
    # A cast alone would also accept '2025-9' and '2025-09-15 tbd'.
    return F.when(
        column(text).rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        column(text).try_cast("date"),
    )


def sheet_week() -> Column:
    """Return the dispatch partition key: the Monday of the row's date cell, or null if the date is invalid."""
    return week_monday(_parse_iso_date(cell("date_kpi")))


def normalize_report(df: DataFrame, run_date: date) -> DataFrame:
    """Parse named cells into typed report rows. Unparseable values get a default instead of failing the run.

    A metric counts as an issue whenever it has a label, including 'Historical'.
    """
    typed_columns = {
        "date_kpi": F.coalesce(_parse_iso_date("date_kpi"), F.lit(run_date)),
        "final_email_action": default_if_empty("final_email_action", NO_ACTION),
    }
    for metric in REPORT_METRICS.values():
        typed_columns |= {
            metric.rate: plain_decimal(metric.rate),
            metric.issues: plain_integer(metric.issues),
            metric.weeks: plain_integer(metric.weeks),
            metric.action: default_if_empty(metric.action, NO_ACTION),
        }
    return df.withColumns(typed_columns).select(
        "row_no",
        *REPORT.columns,
        *[
            (F.col(metric.label) != "").alias(f"has_{name}_issue")
            for name, metric in REPORT_METRICS.items()
        ],
        *[
            format_percent(metric.rate).alias(f"{name}_pct")
            for name, metric in REPORT_METRICS.items()
        ],
    )


def find_suspect_cells(df: DataFrame, monday: date, policy: Policy) -> DataFrame:
    """Return one row per named cell that fails validation as 'unreadable', 'other_week' or 'off_ladder'."""
    kpi_date = _parse_iso_date("date_kpi")
    expected_action = notice_due(
        [plain_integer(metric.weeks) for metric in REPORT_METRICS.values()], policy
    )
    findings = {
        "date_kpi": first_match(
            [(kpi_date.isNull(), "unreadable"), (kpi_date != monday, "other_week")]
        ),
        "final_email_action": F.when(
            default_if_empty("final_email_action", NO_ACTION) != expected_action,
            "off_ladder",
        ),
    }
    for metric in REPORT_METRICS.values():
        for name, parse in {
            metric.rate: plain_decimal,
            metric.issues: plain_integer,
            metric.weeks: plain_integer,
        }.items():
            findings[name] = F.when(
                (F.col(name) != "") & parse(name, otherwise=None).isNull(), "unreadable"
            )
    cell_structs = [
        record(column_name=F.lit(name), cell=name, finding=f"{name}_finding")
        for name in findings
    ]
    return (
        df.withColumns(
            {f"{name}_finding": finding for name, finding in findings.items()}
        )
        .select("row_no", "seller_id", F.inline(F.array(*cell_structs)))
        .dropna(subset="finding")
    )
