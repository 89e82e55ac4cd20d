"""Ingest raw inputs into tables optimized for scoring."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwarden.functions import total
from shopwarden.functions.text import null_if_empty, trim_whitespace
from shopwarden.operators.directory import deduplicate_sellers_with_conflict_counts
from shopwarden.operators.snapshots import get_snapshot
from shopwarden.policy import DEFAULT_POLICY, DEFAULT_RUN_DATE, Policy
from shopwarden.session import (
    run_in_parallel,
    materialize,
    resolve_output_folder,
    small_tasks,
)
from shopwarden.sources.schemas import LOADED_HISTORY, SELLER_ATTRIBUTES, SELLERS
from shopwarden.sources.sinks import (
    publish,
    overwrite_date_partitions,
    overwrite_market_partition,
)
from shopwarden.sources.tables import (
    read_date_partitions,
    read_table,
    estimate_num_partitions,
    union_all,
)

HISTORY_QUARANTINE = "quality_history_quarantine"

# Partition the quarantine table by a copy of `market`, since partition paths cannot distinguish "" from null.
_MARKET_COLUMN_BY_TABLE = {
    LOADED_HISTORY.name: "market",
    HISTORY_QUARANTINE: "filed_under",
}


def _write_with_quarantine(
    df: DataFrame, write_fn: Callable[[DataFrame, str, str], object]
) -> None:
    """Write rows with a complete key to history and quarantine the rest, via `write_fn(df, table_name, market_column)`."""
    has_key = (
        F.isnotnull("date_kpi")
        & null_if_empty("market").isNotNull()
        & F.isnotnull("seller_id")
    )
    tables = {
        LOADED_HISTORY.name: df.filter(has_key).withColumn(
            "seller_id", trim_whitespace("seller_id")
        ),
        HISTORY_QUARANTINE: df.filter(~has_key).withColumn(
            "filed_under", F.col("market")
        ),
    }
    run_in_parallel(
        df.sparkSession,
        *[
            partial(write_fn, table_df, name, _MARKET_COLUMN_BY_TABLE[name])
            for name, table_df in tables.items()
        ],
    )


def _write_date_partitions(
    df: DataFrame, folder: str, dates: Collection[date | None]
) -> None:
    _write_with_quarantine(
        df,
        lambda table_df, name, market_column: overwrite_date_partitions(
            table_df, folder, name, lambda day: day in dates, [market_column]
        ),
    )


def load_history(df: DataFrame, folder: str) -> set[date | None]:
    """Write snapshots partitioned by date and market, overwriting and returning the dates present in `df`.

    Rows missing a date, market or seller ID go to a quarantine table, where the same dates are overwritten.
    """
    dates = {row.date_kpi for row in df.select("date_kpi").distinct().collect()}
    _write_date_partitions(df, folder, dates)
    return dates


def reload_history_date(
    df: DataFrame, folder: str, day: date, market: str | None = None
) -> None:
    """Overwrite the partition for `day` with that date's rows, optionally for a single market only."""
    df = get_snapshot(df, day)
    if market:
        df = df.filter(F.col("market") == market)
        _write_with_quarantine(
            df,
            lambda table_df, name, market_column: overwrite_market_partition(
                table_df, folder, name, day, market_column, market
            ),
        )
    else:
        _write_date_partitions(df, folder, {day})


def _compute_control_totals(history_df: DataFrame, policy: Policy) -> DataFrame:
    """Compute row counts, distinct seller counts and metric totals per market and date.

    Sellers are deduplicated separately because `count_distinct` would buffer and shuffle every sum per seller.
    """
    counts_df = history_df.drop("seller_id").withColumn("is_row", F.lit(True))
    sellers_df = history_df.select("market", "date_kpi", "seller_id").distinct()
    grouped = union_all(counts_df, sellers_df).groupBy("market", "date_kpi")
    return grouped.agg(
        F.count("is_row").alias("n_rows"),
        F.count("seller_id").alias("n_sellers"),
        *[total(metric.source).alias(metric.name) for metric in policy.metrics],
        total("nb_orderline_delivered_30d").alias("delivered"),
    )


def history_partitioned_load(
    spark: SparkSession,
    data_dir: str,
    *,
    reload_dates: Sequence[date] = (DEFAULT_RUN_DATE,),
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load all raw snapshots partitioned by date and market, reload `reload_dates`, and return control totals.

    Downstream jobs can prune partitions to the Mondays and market they score. To correct a table that is
    already loaded, use `history_reload`.
    """
    raw_df = read_table(spark, data_dir, LOADED_HISTORY)
    folder = resolve_output_folder(spark, output_dir, apart_from=data_dir)
    with small_tasks(spark, estimate_num_partitions(spark, data_dir, LOADED_HISTORY)):
        for day in load_history(raw_df, folder).intersection(reload_dates):
            reload_history_date(raw_df, folder, day)
    # Size tasks from the output table: the distinct count holds one entry per seller and date, including earlier loads.
    with small_tasks(spark, estimate_num_partitions(spark, folder, LOADED_HISTORY)):
        return materialize(
            _compute_control_totals(
                read_date_partitions(spark, folder, LOADED_HISTORY.name), policy
            )
        )


def history_reload(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = DEFAULT_RUN_DATE,
    only_market: str | None = None,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Overwrite one date partition of the history table, or one market within it, and return its control totals.

    No other partitions are read or written.
    """
    folder = resolve_output_folder(spark, output_dir, apart_from=data_dir)
    reload_history_date(
        read_table(spark, data_dir, LOADED_HISTORY), folder, day, only_market
    )
    reloaded_df = read_date_partitions(spark, folder, LOADED_HISTORY.name, only=day)
    return _compute_control_totals(
        (
            reloaded_df.filter(F.col("market") == only_market)
            if only_market
            else reloaded_df
        ),
        policy,
    )


def seller_directory(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish one deduplicated row per seller and market with conflict counts, and quarantine rows with null keys."""
    sellers_df = read_table(spark, data_dir, SELLERS)
    folder = resolve_output_folder(spark, output_dir)
    directory_df = deduplicate_sellers_with_conflict_counts(
        sellers_df, DEFAULT_POLICY.for_all_markets()
    ).select("seller_id", "market", *SELLER_ATTRIBUTES, "source_rows", "versions")
    quarantine_df = sellers_df.filter(
        F.col("seller_id").isNull() | F.col("market").isNull()
    )
    published_df, _ = run_in_parallel(
        spark,
        lambda: publish(directory_df, folder, "seller_directory"),
        lambda: publish(quarantine_df, folder, "sellers_quarantine"),
    )
    return published_df
