"""Compute breach streaks and episodes over the weekly series.

Only an observed Monday without a breach ends a streak; a Monday without a snapshot is skipped. Each
window partition holds one row per Monday, so its size is bounded by the number of weeks. All windows
share one shuffle by seller and one sort, and aggregations by seller reuse that shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shopwarden.functions import ColumnLike, column
from shopwarden.functions.ladder import is_in_escalation, notice_due
from shopwarden.operators.snapshots import (
    unpivot_metrics,
    compute_weekly_flags,
    fill_null_rates,
)
from shopwarden.policy import NO_ACTION, Policy


def weekly_window(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy("date_kpi")


def so_far(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_week_index(flags: DataFrame, window: WindowSpec) -> DataFrame:
    """Add `observed_week`, the 1-based index of each Monday within its window partition."""
    return flags.withColumn("observed_week", F.row_number().over(window).cast("bigint"))


def streak_length(breach: ColumnLike, window: WindowSpec) -> Column:
    """Count consecutive observed Mondays in breach, or 0 if not in breach. Requires `with_week_index`."""
    last_compliant_week = F.max(
        F.when(column(breach), 0).otherwise(F.col("observed_week"))
    ).over(so_far(window))
    return F.col("observed_week") - last_compliant_week


def with_streaks(
    flags: DataFrame, policy: Policy, window: WindowSpec | None = None
) -> DataFrame:
    """Add each metric's streak and ever-breached flag, plus `longest_streak` and `final_action`."""
    window = window or weekly_window(*policy.seller_key)
    streaks = {
        metric.streak: streak_length(metric.breach, window) for metric in policy.metrics
    }
    ever_breached = {
        metric.ever: F.max(metric.breach).over(so_far(window))
        for metric in policy.metrics
    }
    return (
        with_week_index(flags, window)
        .withColumns(streaks | ever_breached)
        .withColumns(
            {
                "longest_streak": F.greatest(*streaks),
                "final_action": notice_due(list(streaks), policy),
            }
        )
    )


def compute_weekly_streaks(
    history: DataFrame, policy: Policy, end_date: date | None = None
) -> DataFrame:
    """Compute metrics, streaks and the action per seller and observed Monday. Null rates are filled with 0."""
    return fill_null_rates(
        with_streaks(compute_weekly_flags(history, policy, end_date), policy), policy
    )


def compute_seller_status(
    history: DataFrame, monday: date, policy: Policy
) -> DataFrame:
    """Return the status of each seller observed on `monday`, ignoring later snapshots."""
    return compute_weekly_streaks(history, policy, monday).filter(
        F.col("date_kpi") == monday
    )


def filter_active_sellers(streaks: DataFrame, policy: Policy) -> DataFrame:
    return streaks.filter(is_in_escalation("longest_streak", policy))


def notices_due(history: DataFrame, policy: Policy) -> DataFrame:
    """Return one row per seller and Monday on which a notice was due."""
    due_df = compute_weekly_streaks(history, policy).filter(
        F.col("final_action") != NO_ACTION
    )
    return due_df.select(*policy.seller_key, "date_kpi", "final_action")


def episodes(flags: DataFrame, policy: Policy) -> DataFrame:
    """Return one row per run of consecutive observed Mondays in breach, per seller and metric.

    Uses gaps and islands: the running count of compliant Mondays is constant within a run and rises between runs.
    """
    window = weekly_window(*policy.seller_key)
    compliant_counts = {
        f"{m.name}_clean": F.count_if(~F.col(m.breach)).over(so_far(window))
        for m in policy.metrics
    }
    unpivoted_df = unpivot_metrics(
        flags.withColumns(
            {"next_monday": F.lead("date_kpi").over(window), **compliant_counts}
        ),
        policy,
        keep=[*policy.seller_key, "date_kpi", "next_monday"],
        breach=lambda metric: metric.breach,
        rate=lambda metric: metric.rate,
        clean_before=lambda metric: f"{metric.name}_clean",
    )
    return (
        unpivoted_df.filter("breach")
        .groupBy(*policy.seller_key, "metric", "clean_before")
        .agg(
            F.min("date_kpi").alias("first_monday"),
            F.max("date_kpi").alias("last_monday"),
            F.count("*").alias("weeks"),
            F.max("rate").alias("peak_rate"),
            F.max_by("next_monday", "date_kpi").alias("recovered_on"),
        )
    )


def get_latest_streaks(streaks: DataFrame, monday: date, policy: Policy) -> DataFrame:
    """Return the latest breach, its streak and the current streak per metric for sellers observed on `monday`."""
    unpivoted_df = unpivot_metrics(
        streaks,
        policy,
        keep=[*policy.seller_key, "date_kpi"],
        streak=lambda metric: metric.streak,
    )
    breach_date = F.when(F.col("streak") > 0, F.col("date_kpi"))
    return (
        unpivoted_df.groupBy(*policy.seller_key, "metric")
        .agg(
            F.max(breach_date).alias("last_breach"),
            F.coalesce(F.max_by("streak", breach_date), F.lit(0)).alias(
                "historical_streak"
            ),
            F.max(F.when(F.col("date_kpi") == monday, F.col("streak"))).alias(
                "effective_streak"
            ),
        )
        .filter(F.col("effective_streak").isNotNull())
    )


def streak_state(history: DataFrame, end_date: date, policy: Policy) -> DataFrame:
    """Return each seller's state as of its latest tracked Monday, for incremental use by `update_streak_state`."""
    streaks = compute_weekly_streaks(
        history.filter(F.col("date_kpi") <= end_date), policy
    )
    state_columns = [
        name for metric in policy.metrics for name in (metric.streak, metric.ever)
    ]
    return streaks.groupBy(*policy.seller_key).agg(
        F.max("date_kpi").alias("last_monday"),
        *[F.max_by(name, "date_kpi").alias(name) for name in state_columns],
        F.count("*").alias("observed_weeks"),
    )


def update_streak_state(
    state: DataFrame, flags: DataFrame, policy: Policy
) -> DataFrame:
    """Return the updated state for sellers in one Monday's `flags`, omitting those already at or past that Monday."""

    def increment(name: str) -> Column:
        return F.coalesce(name, F.lit(0)) + 1

    return (
        flags.join(state, policy.seller_key, "left")
        .filter(
            F.col("last_monday").isNull() | (F.col("last_monday") < F.col("date_kpi"))
        )
        .select(
            *policy.seller_key,
            F.col("date_kpi").alias("last_monday"),
            *[
                F.when(F.col(m.breach), increment(m.streak))
                .otherwise(0)
                .alias(m.streak)
                for m in policy.metrics
            ],
            *[
                (F.col(m.breach) | F.col(m.ever).eqNullSafe(True)).alias(m.ever)
                for m in policy.metrics
            ],
            increment("observed_weeks").alias("observed_weeks"),
        )
    )
