"""Column expressions built only from native Spark functions, so no Python UDFs are involved."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def column(value: ColumnLike) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnLike) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column(value).alias(name) for name, value in columns.items()]


def record(**fields: ColumnLike) -> Column:
    return F.struct(*alias_columns(**fields))


def first_match(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    first, *rest = cases
    case_expr = F.when(*first)
    for condition, value in rest:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def total(value: ColumnLike) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))
