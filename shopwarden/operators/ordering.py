"""Row numbers and running aggregates for groups that may be too large for one task.

A window function sorts a whole group in one task. This module range-partitions rows by group key and
sort order instead, which splits a large group into consecutive slices. Each slice is processed
independently and then combined with the aggregate of the group's preceding slices.

Range boundaries are sampled, so the partitioned rows are materialized once: every later step, and every
retry after executor loss, sees the same slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shopwarden.functions import ColumnLike
from shopwarden.session import materialize

SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carried"


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnLike], output_col: str
) -> DataFrame:
    """Add consecutive, 1-based row numbers across the whole DataFrame in the given order."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sliced_df = materialize(
        sorted_df.withColumns(
            {
                SLICE_COLUMN: F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    # Collect one row per slice. Generated IDs are consecutive within a slice, so each slice needs a single offset.
    slice_stats = sorted(
        sliced_df.groupBy(SLICE_COLUMN)
        .agg(F.min(output_col).alias("first"), F.count("*").alias("size"))
        .collect()
    )
    offsets = [0] * (slice_stats[-1][SLICE_COLUMN] + 1 if slice_stats else 1)
    for stats, start in zip(
        slice_stats,
        accumulate([stats.size for stats in slice_stats], initial=1),
        strict=False,
    ):
        offsets[stats[SLICE_COLUMN]] = start - stats.first
    return sliced_df.withColumn(
        output_col, F.col(output_col) + F.get(F.lit(offsets), SLICE_COLUMN)
    ).drop(SLICE_COLUMN)


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-tolerant window operations over rows grouped by `key` and sorted by `order`. Keys must not be null.

    Call `split` once, add any running aggregates, then drop `SLICE_COLUMN`.
    """

    key: Sequence[str]
    order: Sequence[ColumnLike]

    def split(self, df: DataFrame) -> DataFrame:
        return materialize(
            df.repartitionByRange(*self.key, *self.order).withColumn(
                SLICE_COLUMN, F.spark_partition_id()
            )
        )

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add 1-based row numbers within each group."""
        return self.with_running_sum(self.split(df), output_col, F.lit(1)).drop(
            SLICE_COLUMN
        )

    def with_running_sum(
        self, sliced_df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the running sum of a non-null `value` within each group, including the current row."""
        slice_sum = F.sum(value).over(self._in_slice(last_row=Window.currentRow))
        joined = self._with_carried(
            sliced_df.withColumn(output_col, slice_sum), sliced_df, F.sum, value
        )
        return joined.withColumn(
            output_col, F.col(output_col) + F.coalesce(_CARRY_COLUMN, F.lit(0))
        ).drop(_CARRY_COLUMN)

    def with_earlier_max(
        self, sliced_df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the maximum `value` over the group's preceding rows, or null if there is none."""
        slice_max = F.max(value).over(self._in_slice(last_row=-1))
        joined = self._with_carried(
            sliced_df.withColumn(output_col, slice_max), sliced_df, F.max, value
        )
        return joined.withColumn(
            output_col, F.greatest(output_col, _CARRY_COLUMN)
        ).drop(_CARRY_COLUMN)

    def _in_slice(self, last_row: int) -> WindowSpec:
        window = Window.partitionBy(*self.key, SLICE_COLUMN).orderBy(*self.order)
        return window.rowsBetween(Window.unboundedPreceding, last_row)

    def _with_carried(
        self,
        df: DataFrame,
        sliced_df: DataFrame,
        agg_func: Callable[[ColumnLike], Column],
        value: Column,
    ) -> DataFrame:
        preceding_slices = (
            Window.partitionBy(*self.key)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_df = (
            sliced_df.groupBy(*self.key, SLICE_COLUMN)
            .agg(agg_func(value).alias(_CARRY_COLUMN))
            .withColumn(_CARRY_COLUMN, agg_func(_CARRY_COLUMN).over(preceding_slices))
            .filter(F.col(_CARRY_COLUMN).isNotNull())
        )
        # Only a slice's first group can start in an earlier slice, so at most one row per slice is broadcast.
        return df.join(F.broadcast(carry_df), [*self.key, SLICE_COLUMN], "left")
