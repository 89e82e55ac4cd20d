"""Read and write spreadsheets as CSV files, with columns identified by position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwarden.functions.text import or_empty
from shopwarden.sources import folders
from shopwarden.sources.schemas import REPORT, STRING, build_schema
from shopwarden.sources.tables import create_literal_df, union_all

# RFC 4180 quoting, with no trimming and no backslash escapes, so that any text round-trips unchanged.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Marks a folder whose part files form a single CSV, with the header only in the first part.
_ONE_HEADER = "_ONE_HEADER"


def _write(df: DataFrame, folder: str, header: bool) -> None:
    df.write.options(**_CSV_OPTIONS, header=header, quoteAll=True, lineSep="\n").csv(
        folder
    )


def write_sheet_csv(df: DataFrame, path: str) -> str:
    """Write string columns as CSV to the next version under `path`, and return that version's path.

    Every part file has a header row. If `df` is sorted, reading the files in name order preserves the sort order.
    """
    with folders.new_version(df.sparkSession, path) as version_path:
        _write(df, version_path, header=True)
    return version_path


def write_report_csv(df: DataFrame, path: str) -> str:
    return write_sheet_csv(df.select(REPORT.columns), path)


def export_report_csv(
    df: DataFrame,
    column_exprs: Sequence[Column],
    sort_exprs: Sequence[Column],
    path: str,
) -> str:
    """Write the sorted 20-column report with a single header row. Part files concatenate in name order into one CSV."""
    header_df = create_literal_df(df.sparkSession, [{"is_header": True}])
    sorted_df = union_all(df, header_df).orderBy(
        F.col("is_header").asc_nulls_last(), *sort_exprs
    )
    named_exprs = zip(REPORT.columns, column_exprs, strict=True)
    output_df = sorted_df.select(
        [
            F.when(F.col("is_header"), name).otherwise(expr).alias(name)
            for name, expr in named_exprs
        ]
    )
    with folders.new_version(df.sparkSession, path) as version_path:
        _write(output_df, version_path, header=False)
        folders.write_marker(df.sparkSession, version_path, _ONE_HEADER)
    return version_path


def read_sheet_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read each data row as a `cells` array of at most `len(columns)` values, with `file` and `position` for ordering.

    Header names are ignored, and rows with too few fields are not padded. Fields may contain line breaks,
    so each file is read by a single task.
    """
    schema = build_schema(**dict.fromkeys([*columns, "misshapen"], STRING))
    delimiter_count = F.regexp_count(
        F.regexp_replace("misshapen", '"[^"]*"', ""), F.lit(",")
    )
    field_count = F.coalesce(delimiter_count + 1, F.lit(len(columns)))

    def read_files(paths: list[str], header: bool) -> DataFrame:
        reader = spark.read.schema(schema).options(
            **_CSV_OPTIONS, multiLine=True, columnNameOfCorruptRecord="misshapen"
        )
        return reader.csv(paths, header=header).select(
            F.slice(F.array(*map(or_empty, columns)), 1, field_count).alias("cells"),
            F.col("_metadata.file_path").alias("file"),
            F.monotonically_increasing_id().alias("position"),
        )

    path = folders.get_current_version(spark, path)
    has_single_header = folders.is_folder(spark, path) and folders.exists(
        spark, f"{path}/{_ONE_HEADER}"
    )
    first_path, *other_paths = (
        folders.glob_paths(spark, f"{path}/*.csv") if has_single_header else [path]
    )
    return (
        read_files([first_path], header=True).union(
            read_files(other_paths, header=False)
        )
        if other_paths
        else read_files([first_path], header=True)
    )


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_sheet_csv(spark, path, REPORT.columns)
