"""Strictly parse submitted CSV files into records and cells.

Spark's CSV reader tolerates malformed quoting, which can shift one seller's address into another seller's row.
This parser rejects the whole file instead. It otherwise follows RFC 4180, except that a bare line feed or
carriage return also ends a record, and a quote inside an unquoted cell is treated as a literal character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwarden.functions import alias_columns
from shopwarden.functions.text import or_empty

HEADER_RECORD = 1

# Sentinel record number for a file with malformed quoting.
BROKEN_FILE = 0

# All quantifiers are possessive, so matching runs in linear time and cannot overflow the stack on large files.
_CELL_PATTERN = r'(?>"(?:[^"]++|"")*+"|(?!")[^,\r\n]*+)'
_RECORD_PATTERN = rf"(?![\r\n]|\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+(?![^\r\n])"
_FILE_PATTERN = rf"\A(?:[\r\n]*+{_RECORD_PATTERN})*+[\r\n]*+\z"


def split_records(files: DataFrame) -> DataFrame:
    """Split each file's `content` into rows of `file_id`, 1-based `record_no` and raw `record` text.

    A byte order mark and empty lines are skipped. A malformed file yields a single row with a null `record`.
    """
    text = F.regexp_replace(or_empty("content"), "\\A\N{BYTE ORDER MARK}", "")
    records = F.when(
        F.col("is_sound"), F.regexp_extract_all("text", F.lit(_RECORD_PATTERN), 0)
    )
    return (
        files.select("file_id", text.alias("text"))
        .withColumn("is_sound", F.col("text").rlike(_FILE_PATTERN))
        .select(
            "file_id",
            F.posexplode(records.otherwise(F.array(F.lit(None)))).alias(
                "position", "record"
            ),
        )
        .select("file_id", *alias_columns(record_no=_record_number(), record="record"))
    )


def _record_number() -> Column:
    return (
        F.when(F.isnull("record"), BROKEN_FILE)
        .otherwise(F.col("position") + HEADER_RECORD)
        .cast("bigint")
    )


def parse_record_cells(record_col: str) -> Column:
    """Parse a record into an array of unquoted cells, preserving whitespace."""

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.startswith('"'), unescaped).otherwise(cell)

    return F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(","), record_col), F.lit(f",({_CELL_PATTERN})"), 1
        ),
        unquote,
    )
