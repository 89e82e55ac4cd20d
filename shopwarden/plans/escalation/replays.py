"""Recompute historical decisions: backfills, late-data restatements and what-if analyses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwarden.functions import total
from shopwarden.functions.dates import is_monday, local_date, week_monday, week_number
from shopwarden.functions.ladder import is_breach, notice_count_aggregates, notice_due
from shopwarden.operators.snapshots import (
    get_count_columns,
    flag_breaches,
    filter_scored_markets,
    unpivot_metrics,
    aggregate_snapshots,
    get_weekly_history,
    compute_weekly_sums,
    with_rates,
)
from shopwarden.operators.streaks import (
    filter_active_sellers,
    weekly_window,
    with_week_index,
    streak_length,
    compute_weekly_streaks,
    with_streaks,
)
from shopwarden.policy import (
    DEFAULT_POLICY,
    NO_ACTION,
    NOTICE_TYPES,
    SUSPENSION,
    Metric,
    Policy,
)
from shopwarden.session import resolve_output_folder
from shopwarden.sources.schemas import HISTORY, LOADED_HISTORY
from shopwarden.sources.sinks import read_with_same_schema, overwrite_date_partitions
from shopwarden.sources.tables import (
    create_literal_df,
    read_table,
    union_all,
    estimate_num_partitions,
)


def escalation_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_monday: date | None = None,
    last_monday: date | None = None,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Backfill decisions for every Monday in a date range in one pass, and write them partitioned by date.

    Streaks never depend on later weeks, so each Monday's result matches a run on that day. The range
    is inclusive, and an omitted bound leaves it open-ended. Partitions outside the range are preserved.
    """
    start_date = max(first_monday or date.min, policy.start_date)
    end_date = last_monday or date.max
    decisions_df = (
        filter_active_sellers(
            compute_weekly_streaks(
                read_table(spark, data_dir, HISTORY), policy, last_monday
            ),
            policy,
        )
        .filter(F.col("date_kpi").between(start_date, end_date))
        .withColumn("week_no", week_number("date_kpi", policy.start_date))
        .select(
            "date_kpi", *policy.seller_key, "week_no", *policy.streaks, "final_action"
        )
    )
    folder = resolve_output_folder(spark, output_dir)
    version = overwrite_date_partitions(
        decisions_df,
        folder,
        "escalation_decisions",
        covers=lambda day: start_date <= day <= end_date,
    )
    return read_with_same_schema(decisions_df, version)


def _build_weekly_sum_versions(history_df: DataFrame, policy: Policy) -> DataFrame:
    """Return one row per version of a seller's weekly sums, visible to runs in [`known_from`, `known_until`)."""
    weekly_df = filter_scored_markets(
        get_weekly_history(history_df, policy.start_date), policy
    )
    just_before_load = F.timestamp_micros(F.unix_micros("loaded_at") - 1)
    first_visible_run = F.greatest(
        "date_kpi", F.next_day(local_date(just_before_load, "UTC"), "Mon")
    )
    increments_df = aggregate_snapshots(
        weekly_df.withColumn("known_from", first_visible_run),
        policy,
        also_by=["known_from"],
    )
    version_window = Window.partitionBy(*policy.seller_key, "date_kpi").orderBy(
        "known_from"
    )
    return (
        increments_df.repartition(*policy.seller_key)
        .withColumns(
            {
                name: F.sum(name).over(version_window)
                for name in get_count_columns(policy)
            }
        )
        .withColumn("known_until", F.lead("known_from").over(version_window))
    )


def late_snapshot_restatement(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return decisions that differ between the data loaded as of each Monday at 00:00 UTC and the current data.

    Each seller's series is scored once with all rows, and once more for each Monday on which its data was
    incomplete. Sellers without late-arriving rows add no extra work, and all scoring shares one shuffle.
    """
    seller_key = policy.seller_key
    kpi_date = F.col("date_kpi")
    run_col = F.col("run")
    current_run = F.lit(date.max)

    def is_visible_as_of(run_date: Column) -> Column:
        return (F.col("known_from") <= run_date) & F.coalesce(
            run_date < F.col("known_until"), F.lit(True)
        )

    def get_action_as_of(run_date: Column) -> Column:
        return F.coalesce(
            F.max(F.when(run_col == run_date, F.col("final_action"))), F.lit(NO_ACTION)
        )

    weeks_per_run_df = (
        flag_breaches(
            _build_weekly_sum_versions(
                read_table(spark, data_dir, LOADED_HISTORY), policy
            ),
            policy,
        )
        .withColumn(
            "was_incomplete",
            F.max("known_from").over(weekly_window(*seller_key)) > kpi_date,
        )
        .withColumn(
            "runs",
            F.collect_set(F.when(F.col("was_incomplete"), kpi_date)).over(
                Window.partitionBy(*seller_key)
            ),
        )
        .withColumn(
            "run",
            F.explode(F.filter(F.array_append("runs", current_run), is_visible_as_of)),
        )
    )
    return (
        with_streaks(weeks_per_run_df, policy, weekly_window(*seller_key, "run"))
        .filter(F.col("was_incomplete") & run_col.isin(kpi_date, current_run))
        .groupBy("date_kpi", *seller_key)
        .agg(
            get_action_as_of(kpi_date).alias("action_then"),
            get_action_as_of(current_run).alias("action_now"),
        )
        .filter(F.col("action_then") != F.col("action_now"))
    )


def _count_notices_per_trial(
    rates_df: DataFrame, trials: Sequence[Policy], policy: Policy
) -> DataFrame:
    """Count the notices of each type triggered by each trial's thresholds, per seller and `trial` number.

    A metric's streak does not depend on the other metric's limit, so trials share their streak columns,
    and all of them share one shuffle and one sort.
    """

    def get_streak_name(metric: Metric, trial: Policy) -> str:
        return f"{metric.name}_{trial.min_issues}_{metric.limit}".replace(".", "_")

    seller_window = weekly_window(*policy.seller_key)
    rules = {
        get_streak_name(metric, trial): (metric, trial.min_issues)
        for trial in trials
        for metric in trial.metrics
    }
    streak_cols = {
        name: streak_length(
            is_breach(metric.name, metric.rate, min_issues, metric.limit), seller_window
        )
        for name, (metric, min_issues) in rules.items()
    }
    streaks_by_trial = [
        F.array(*[get_streak_name(metric, trial) for metric in trial.metrics])
        for trial in trials
    ]
    return (
        with_week_index(rates_df, seller_window)
        .withColumns(streak_cols)
        .filter(F.greatest(*streak_cols) > 0)
        .select(
            *policy.seller_key,
            F.posexplode(F.array(*streaks_by_trial)).alias("trial", "streaks"),
        )
        .withColumn(
            "action",
            notice_due(
                [F.col("streaks")[i] for i in range(len(policy.metrics))], policy
            ),
        )
        .filter(F.col("action") != NO_ACTION)
        .groupBy(*policy.seller_key, "trial")
        .agg(*notice_count_aggregates("action"))
    )


def threshold_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    min_issues: Sequence[int] = (2, 5),
    defective_limits: Sequence[float] = (0.02, 0.03, 0.04),
    appearance_limits: Sequence[float] = (0.005, 0.0075, 0.01),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count the notices and suspended sellers each threshold combination would have produced, including zeros."""
    trials = [
        policy.with_thresholds(*thresholds)
        for thresholds in product(min_issues, defective_limits, appearance_limits)
    ]
    thresholds_df = create_literal_df(
        spark,
        [
            {"trial": trial_id, "min_issues": trial.min_issues}
            | {
                f"{metric.name}_limit": F.lit(metric.limit).cast("decimal(5,4)")
                for metric in trial.metrics
            }
            for trial_id, trial in enumerate(trials)
        ],
    )
    rates_df = with_rates(
        compute_weekly_sums(read_table(spark, data_dir, HISTORY), policy), policy
    )
    return (
        union_all(thresholds_df, _count_notices_per_trial(rates_df, trials, policy))
        .groupBy("trial")
        .agg(
            *[F.max(name).alias(name) for name in thresholds_df.drop("trial").columns],
            *[total(notice.counter).alias(notice.counter) for notice in NOTICE_TYPES],
            F.count_if(F.col(SUSPENSION.counter) > 0).alias("suspended_sellers"),
        )
        .drop("trial")
    )


def streak_gap_audit(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return decisions that would differ if a missing Monday snapshot reset the streak instead of being skipped."""
    seller_window = weekly_window(*policy.seller_key)
    strict_streaks = [F.least(streak, "mondays_in_a_row") for streak in policy.streaks]
    return (
        compute_weekly_streaks(read_table(spark, data_dir, HISTORY), policy)
        .withColumn(
            "no_gap", F.datediff("date_kpi", F.lag("date_kpi").over(seller_window)) == 7
        )
        .withColumn("mondays_in_a_row", streak_length("no_gap", seller_window) + 1)
        .select(
            *policy.seller_key,
            "date_kpi",
            F.col("final_action").alias("action_lenient"),
            notice_due(strict_streaks, policy).alias("action_strict"),
        )
        .filter(F.col("action_lenient") != F.col("action_strict"))
    )


def midweek_breaches(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find weeks in which a metric breached between Tuesday and Sunday, but not on the Monday used for scoring.

    Partial aggregation would barely reduce the row count, so rows are repartitioned by seller and week first.
    Both aggregations reuse that shuffle, and the partition count scales with the history to keep task size bounded.
    """
    history_df = (
        filter_scored_markets(
            read_table(spark, data_dir, HISTORY).filter(
                F.col("date_kpi") >= policy.start_date
            ),
            policy,
        )
        .withColumn("week_monday", week_monday("date_kpi"))
        .repartition(
            estimate_num_partitions(spark, data_dir, HISTORY),
            *policy.seller_key,
            "week_monday",
        )
    )
    daily_metrics_df = unpivot_metrics(
        flag_breaches(
            aggregate_snapshots(history_df, policy, also_by=["week_monday"]), policy
        ),
        policy,
        keep=[*policy.seller_key, "week_monday", "date_kpi"],
        breach=lambda metric: metric.breach,
        rate=lambda metric: metric.rate,
    )
    breach_flag = F.col("breach")
    monday_flag = is_monday("date_kpi")
    return (
        daily_metrics_df.filter(breach_flag | monday_flag)
        .groupBy(*policy.seller_key, "week_monday", "metric")
        .agg(
            F.when(F.bool_or(monday_flag), "clean")
            .otherwise("missing")
            .alias("monday_state"),
            F.count_if(breach_flag).alias("breach_days"),
            F.min(F.when(breach_flag, F.col("date_kpi"))).alias("first_breach"),
            F.max(F.when(breach_flag, F.col("rate"))).alias("peak_rate"),
        )
        .filter(F.col("first_breach") > F.col("week_monday"))
    )
