"""DataFrame and column helpers shared by several operators. None of them run Python code on executors."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwarden.functions import ColumnLike, column, alias_columns
from shopwarden.session import scratch_folder, stored, temporary_setting

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_BROADCAST_ROWS = 1_000_000

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


def staged(rows: DataFrame) -> DataFrame:
    """Materialize an intermediate result to shared storage and clean up the shuffle files used to compute it."""
    with temporary_setting(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return stored(
            rows, _scratch_dir.get() and f"{_scratch_dir.get()}/{uuid.uuid4().hex}"
        )


def keeping_only_its_result(
    steps: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to stage its result and delete its intermediate staged tables."""

    @wraps(steps)
    def wrapper(rows: DataFrame, *args: Any) -> DataFrame:
        with scratch_folder(rows.sparkSession) as scratch_path:
            token = _scratch_dir.set(scratch_path)
            try:
                result_df = steps(rows, *args)
            finally:
                _scratch_dir.reset(token)
            return staged(result_df)

    return wrapper


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small. Runs a count, so the input should be materialized and narrow."""
    return F.broadcast(rows) if rows.count() <= _MAX_BROADCAST_ROWS else rows


def string_or_empty(value: ColumnLike) -> Column:
    """Replace null with an empty string. The cast handles all-null columns, which files store without a type."""
    return F.coalesce(column(value).cast("string"), F.lit(""))


def evaluate_once(value: ColumnLike, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise re-evaluate it on every lambda call."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def indices(count: Column) -> Column:
    """Return an array of 0 to `count` - 1, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def pack_row(rows: DataFrame, **extra_columns: ColumnLike) -> DataFrame:
    """Nest all input columns in a `row` struct so that the given extra columns can be added without name collisions."""
    return rows.select(F.struct("*").alias("row"), *alias_columns(**extra_columns))


def unpack_row(rows: DataFrame, **output_columns: ColumnLike) -> DataFrame:
    """Expand the `row` struct and add the given columns, replacing any that have the same name."""
    names = rows.schema["row"].dataType.names
    input_columns = {
        name.lower() if name.lower() in output_columns else name: F.col("row").getField(
            name
        )
        for name in names
    }
    return rows.select(alias_columns(**input_columns | output_columns))


def assign_fold(doc_id: ColumnLike, n_folds: int) -> Column:
    """Assign a document to a deterministic fold for holdout splits. Returns null if the ID is null."""
    return F.crc32(column(doc_id).cast("string")) % n_folds
