"""Weekly escalation jobs. `run_date` may be any day; each job reports on the Monday of that week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwarden.functions import first_match
from shopwarden.functions.dates import WEEK, report_monday
from shopwarden.functions.ladder import (
    any_breach,
    is_in_escalation,
    escalation_action,
    notice_count_aggregates,
)
from shopwarden.operators.directory import enrich_sellers
from shopwarden.operators.ordering import add_row_numbers
from shopwarden.operators.report import (
    metrics_breaching,
    quality_report,
    format_report_cells,
    report_sort_keys,
    urgency_sort_keys,
)
from shopwarden.operators.snapshots import get_count_columns, compute_flags_for_date
from shopwarden.operators.streaks import (
    filter_active_sellers,
    weekly_window,
    so_far,
    compute_seller_status,
    compute_weekly_streaks,
)
from shopwarden.policy import DEFAULT_POLICY, DEFAULT_RUN_DATE, Policy
from shopwarden.session import resolve_output_folder
from shopwarden.sources.report_csv import export_report_csv
from shopwarden.sources.schemas import (
    CONTACTS,
    HISTORY,
    REPORT,
    SELLER_ATTRIBUTES,
    SELLERS,
)
from shopwarden.sources.sinks import read_with_same_schema, overwrite_date_partitions
from shopwarden.sources.tables import read_table, read_tables


def weekly_quality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    start_date: date | None = None,
    market: str | None = None,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the weekly report: rates, streaks, labels and the notice due for every seller in escalation.

    Overwrites only the report Monday's partition of `quality_report`. Also exports a CSV, most urgent first,
    to `quality_report_csv/<Monday>`. Large exports are split into parts that concatenate with a single header.
    The report has no market column, so use one `output_dir` per market.
    """
    monday = report_monday(run_date)
    folder = resolve_output_folder(spark, output_dir)
    history, sellers, contacts = read_tables(
        spark, data_dir, HISTORY, SELLERS, CONTACTS
    )
    report = quality_report(
        history, sellers, contacts, run_date, policy.scoped(market, start_date)
    )
    published = read_with_same_schema(
        report,
        overwrite_date_partitions(
            report, folder, REPORT.name, covers=lambda day: day == monday
        ),
    )
    export_report_csv(
        published,
        format_report_cells(),
        report_sort_keys(),
        f"{folder}/{REPORT.name}_csv/{monday}",
    )
    return published


def current_seller_status(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the report Monday's 30-day counts, rates and breach flags for all sellers, including compliant ones."""
    history, sellers = read_tables(spark, data_dir, HISTORY, SELLERS)
    return enrich_sellers(
        compute_flags_for_date(history, report_monday(run_date), policy),
        sellers,
        policy,
    ).select(
        *policy.seller_key,
        *SELLER_ATTRIBUTES,
        *get_count_columns(policy),
        *policy.rates,
        *policy.breaches,
    )


def escalation_priority_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Rank all of this week's reported sellers by urgency, with `priority` 1 as the most urgent."""
    active_sellers = filter_active_sellers(
        compute_seller_status(
            read_table(spark, data_dir, HISTORY), report_monday(run_date), policy
        ),
        policy,
    )
    queue = active_sellers.select(
        *policy.seller_key,
        "final_action",
        "longest_streak",
        *policy.streaks,
        *policy.rates,
    )
    sort_keys = [
        *urgency_sort_keys("final_action", policy.streaks, policy.rates),
        *policy.seller_key,
    ]
    return add_row_numbers(queue, sort_keys, "priority").select(
        *policy.seller_key,
        "priority",
        "final_action",
        metrics_breaching(policy.streaks).alias("metrics_breaching"),
        "longest_streak",
        *policy.rates,
    )


def all_markets_escalation(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute escalation decisions for all markets in one pass and write them partitioned by date and market."""
    monday = report_monday(run_date)
    policy = policy.for_all_markets()
    active_sellers = filter_active_sellers(
        compute_seller_status(read_table(spark, data_dir, HISTORY), monday, policy),
        policy,
    )
    decisions = active_sellers.select(
        "date_kpi", *policy.seller_key, *policy.rates, *policy.streaks, "final_action"
    )
    folder = resolve_output_folder(spark, output_dir)
    version = overwrite_date_partitions(
        decisions,
        folder,
        "market_escalations",
        lambda day: day == monday,
        then_by=["market"],
    )
    # Spark writes an empty partition value as null. No decision has a null market, so restoring "" is safe.
    return (
        read_with_same_schema(decisions, version)
        .drop("date_kpi")
        .fillna({"market": ""})
    )


def report_week_over_week(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Classify sellers in this or last week's report as entered, stayed, recovered, over cap or missing a snapshot."""
    monday = report_monday(run_date)

    def get_streak_on(day: date) -> Column:
        return F.max(F.when(F.col("date_kpi") == day, F.col("longest_streak")))

    was_active = is_in_escalation("streak_before", policy)
    is_active = is_in_escalation("streak_now", policy)
    movement_rules = [
        (was_active & is_active, "stayed"),
        (is_active, "entered"),
        (F.col("streak_now") == 0, "recovered"),
        (F.col("streak_now").isNotNull(), "over_cap"),
    ]
    return (
        compute_weekly_streaks(read_table(spark, data_dir, HISTORY), policy, monday)
        .filter(F.col("date_kpi") >= monday - WEEK)
        .groupBy(*policy.seller_key)
        .agg(
            get_streak_on(monday - WEEK).alias("streak_before"),
            get_streak_on(monday).alias("streak_now"),
        )
        .filter(was_active | is_active)
        .withColumn("movement", first_match(movement_rules, "no_snapshot"))
    )


def over_cap_sellers(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Sellers that the report hides because a streak is past suspension, and the notice that this suppresses."""
    monday = report_monday(run_date)
    cumulative_window = so_far(weekly_window(*policy.seller_key))

    def get_cap_exceeded_date(streak: str) -> Column:
        return F.max(
            F.when(F.col(streak) == policy.suspension_week + 1, F.col("date_kpi"))
        ).over(cumulative_window)

    hidden_since = first_match(
        (F.col(streak) == F.col("longest_streak"), get_cap_exceeded_date(streak))
        for streak in policy.streaks
    )
    suppressed_action = escalation_action(
        [F.least(*policy.streaks)], policy, otherwise=None
    )
    return (
        compute_weekly_streaks(read_table(spark, data_dir, HISTORY), policy, monday)
        .withColumn("hidden_since", hidden_since)
        .filter(
            (F.col("date_kpi") == monday)
            & (F.col("longest_streak") > policy.suspension_week)
        )
        .select(
            *policy.seller_key,
            *policy.streaks,
            "delivered",
            "hidden_since",
            suppressed_action.alias("suppressed_action"),
        )
    )


def owner_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count this week's total, breaching and over-cap sellers, and the notices due, per account owner."""
    history, sellers = read_tables(spark, data_dir, HISTORY, SELLERS)
    return (
        enrich_sellers(
            compute_seller_status(history, report_monday(run_date), policy),
            sellers,
            policy,
        )
        .groupBy("seller_owner_name")
        .agg(
            F.count("*").alias("sellers"),
            F.count_if(any_breach(policy)).alias("breaching"),
            F.count_if(F.col("longest_streak") > policy.suspension_week).alias(
                "over_cap"
            ),
            *notice_count_aggregates("final_action"),
        )
    )
