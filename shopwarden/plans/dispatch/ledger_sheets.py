"""Export ledgers as readable CSV sheets with local timestamps, and import manually maintained ledgers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from shopwarden.functions.dates import format_local_time, parse_local_time
from shopwarden.functions.numbers import plain_integer, written_double
from shopwarden.functions.text import or_empty
from shopwarden.operators.sheet import to_sheet
from shopwarden.policy import DEFAULT_DESK, Desk
from shopwarden.session import run_in_parallel, resolve_output_folder
from shopwarden.sources import folders
from shopwarden.sources.report_csv import read_sheet_csv, write_sheet_csv
from shopwarden.sources.schemas import (
    DOUBLE,
    TIMESTAMP,
    LOGS,
    LONG,
    SHEET,
    TRACKING,
    Table,
)
from shopwarden.sources.sinks import append_new_rows
from shopwarden.sources.tables import (
    empty_table,
    read_ledger,
    read_internal_table,
    require_unmerged,
    union_all,
)

LEDGER_TABLES = (TRACKING, *LOGS.values())

# Leading columns of the import result, in order. The remaining log columns follow.
_LEADING_COLUMNS = [
    "ledger",
    "sheet_row",
    "tracking_id",
    "seller_id",
    "seller_name",
    "email",
    *TRACKING.columns[3:],
]


def _sheet_fields(ledger: Table) -> list[StructField]:
    """Return the ledger's fields except `log_row`, which is implied by row position in a sheet."""
    return [field for field in ledger.schema if field.name != "log_row"]


def _format_cell(field: StructField, desk: Desk) -> Column:
    is_timestamp = field.dataType == TIMESTAMP
    text = (
        format_local_time(field.name, desk.time_zone)
        if is_timestamp
        else F.col(field.name).cast("string")
    )
    return or_empty(text).alias(field.name)


def _parse_cell(cell: Column, data_type: DataType, desk: Desk) -> Column:
    parsers = {
        TIMESTAMP: partial(parse_local_time, zone=desk.time_zone),
        LONG: partial(plain_integer, otherwise=None),
        DOUBLE: written_double,
    }
    return parsers.get(data_type, or_empty)(cell)


def export_sheets(
    spark: SparkSession, ledger_dir: str, sheet_dir: str, desk: Desk = DEFAULT_DESK
) -> None:
    """Write each ledger to `<name>.csv`, a folder of CSV files ordered by name, each with a header.

    Logs are sorted by row number and the tracking ledger by send time.
    """

    def export_ledger(ledger: Table) -> None:
        sort_keys = (
            [F.col("sent_at").asc_nulls_last(), "tracking_id"]
            if ledger == TRACKING
            else ["log_row"]
        )
        sorted_df = read_ledger(spark, ledger_dir, ledger).orderBy(sort_keys)
        formatted_df = sorted_df.select(
            [_format_cell(field, desk) for field in _sheet_fields(ledger)]
        )
        write_sheet_csv(formatted_df, f"{sheet_dir}/{ledger.name}.csv")

    run_in_parallel(
        spark, *[partial(export_ledger, ledger) for ledger in LEDGER_TABLES]
    )


def adopt_ledger_sheets(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger_dir: str | None = None,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Initialize typed ledgers from the `<name>.csv` sheets in `data_dir`, each a file or a folder of files.

    Cells map to columns by position. Rows are numbered from 2 across a sheet's files, and logs preserve those
    numbers so responses still match each seller's first notice. A missing sheet yields an empty ledger, and
    unparseable timestamps or numbers become null. The import is idempotent. Returns the rows of all four ledgers.
    """
    if not folders.is_folder(spark, data_dir):
        raise FileNotFoundError(f"no such folder: {data_dir}")
    folder = resolve_output_folder(spark, ledger_dir)
    require_unmerged(spark, folder)
    target_tables = [ledger.extended(sheet_row=LONG) for ledger in LEDGER_TABLES]
    if (
        not union_all(
            *[read_internal_table(spark, folder, ledger) for ledger in target_tables]
        )
        .filter("sheet_row IS NULL")
        .isEmpty()
    ):
        raise ValueError(
            f"{folder} already holds other ledger rows; adopt sheets before the first dispatch"
        )

    def import_ledger(ledger: Table, target_table: Table) -> DataFrame:
        path = f"{data_dir}/{ledger.name}.csv"
        fields = _sheet_fields(ledger)
        sheet_df = empty_table(spark, SHEET.schema)
        if folders.exists(spark, path):
            raw_df = read_sheet_csv(spark, path, [field.name for field in fields])
            sheet_df = to_sheet(raw_df, F.col("cells"), ["file", "position"])
        parsed_cols = {
            field.name: _parse_cell(F.get("cells", i), field.dataType, desk)
            for i, field in enumerate(fields)
        }
        parsed_df = sheet_df.withColumns(
            parsed_cols | dict.fromkeys(["log_row", "sheet_row"], F.col("row_no"))
        )
        append_new_rows(parsed_df, folder, target_table, ["sheet_row"])
        return (
            read_internal_table(spark, folder, target_table)
            .withColumn("ledger", F.lit(ledger.name))
            .drop("log_row")
        )

    imported_df = union_all(
        *run_in_parallel(
            spark,
            *[
                partial(import_ledger, *pair)
                for pair in zip(LEDGER_TABLES, target_tables, strict=True)
            ],
        )
    )
    return imported_df.select(*dict.fromkeys([*_LEADING_COLUMNS, *imported_df.columns]))


def ledger_sheet_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Export the four ledgers as sheets, re-import them, and return the imported rows."""
    folder = resolve_output_folder(spark, output_dir)
    export_sheets(spark, data_dir, folder, desk)
    return adopt_ledger_sheets(spark, folder, desk=desk)
