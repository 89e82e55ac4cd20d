"""Weekly time series used for escalation decisions: breach flags, episodes and streaks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopwarden.functions.dates import WEEK, report_monday
from shopwarden.operators.snapshots import compute_flags_for_date, compute_weekly_flags
from shopwarden.operators.streaks import (
    update_streak_state,
    weekly_window,
    episodes,
    get_latest_streaks,
    with_week_index,
    streak_state,
    compute_weekly_streaks,
)
from shopwarden.policy import DEFAULT_POLICY, DEFAULT_RUN_DATE, Policy
from shopwarden.session import resolve_output_folder
from shopwarden.sources.keyed import KeyedTable
from shopwarden.sources.schemas import (
    DATE,
    BOOLEAN,
    HISTORY,
    LONG,
    STRING,
    Table,
    build_schema,
)
from shopwarden.sources.tables import read_table

# The weeks around the default run date, with that date repeated to simulate a retry.
DEFAULT_MERGE_DATES = (
    DEFAULT_RUN_DATE - WEEK,
    DEFAULT_RUN_DATE,
    DEFAULT_RUN_DATE,
    DEFAULT_RUN_DATE + WEEK,
)


def weekly_breach_flags(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return rates and breach flags per seller and observed Monday. A rate is null when nothing was delivered."""
    flags_df = compute_weekly_flags(read_table(spark, data_dir, HISTORY), policy)
    return with_week_index(flags_df, weekly_window(*policy.seller_key)).select(
        *policy.seller_key,
        "date_kpi",
        "observed_week",
        "delivered",
        *policy.rates,
        *policy.breaches,
    )


def breach_episodes(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each episode of consecutive Monday breaches per seller and metric, with its length, peak rate and end."""
    episodes_df = episodes(
        compute_weekly_flags(read_table(spark, data_dir, HISTORY), policy), policy
    )
    episode_cols = [
        "first_monday",
        "last_monday",
        "weeks",
        "peak_rate",
        "clean_before",
        "recovered_on",
    ]
    return episodes_df.select(*policy.seller_key, "metric", *episode_cols)


def latest_breach_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the latest breach (of any age), its streak and the current streak per active seller and metric."""
    monday = report_monday(run_date)
    return get_latest_streaks(
        compute_weekly_streaks(read_table(spark, data_dir, HISTORY), policy, monday),
        monday,
        policy,
    )


def get_streak_table(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> KeyedTable:
    """Return the state table for `incremental_streak_upsert`. Each revision is the merged Monday's date ordinal."""
    schema = build_schema(
        **dict.fromkeys(policy.seller_key, STRING),
        last_monday=DATE,
        **dict.fromkeys(policy.streaks, LONG),
        **{metric.ever: BOOLEAN for metric in policy.metrics},
        observed_weeks=LONG,
    )
    return KeyedTable(spark, folder, Table("streak_state", schema), policy.seller_key)


def incremental_streak_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    mondays: Sequence[date] = DEFAULT_MERGE_DATES,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Incrementally upsert every seller's streaks into the state table, one Monday at a time.

    The first run bootstraps the table from the history before the first given Monday. Each later merge
    reads only the table and that Monday's rows. Already merged Mondays are skipped and missed Mondays
    are backfilled first, so the table always matches a full recomputation over the history.
    """
    history_df = read_table(spark, data_dir, HISTORY)
    state_table = get_streak_table(
        spark, resolve_output_folder(spark, output_dir), policy
    )
    for monday in map(report_monday, mondays):
        if monday < policy.start_date:
            raise ValueError(
                f"{monday} is before tracking starts on {policy.start_date}"
            )
        if state_table.last_revision() is None:
            state_table.upsert(
                streak_state(history_df, monday - WEEK, policy),
                (monday - WEEK).toordinal(),
            )
        for ordinal in range(
            state_table.last_revision() + 7, monday.toordinal() + 1, 7
        ):
            flags_df = compute_flags_for_date(
                history_df, date.fromordinal(ordinal), policy
            )
            state_table.upsert(
                update_streak_state(state_table.read(), flags_df, policy), ordinal
            )
    return state_table.read()
