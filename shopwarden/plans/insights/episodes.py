"""Escalation and duration analysis of breach episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwarden.operators.directory import enrich_sellers
from shopwarden.operators.snapshots import compute_weekly_flags
from shopwarden.operators.streaks import episodes
from shopwarden.policy import DEFAULT_POLICY, Policy
from shopwarden.sources.schemas import HISTORY, SELLERS
from shopwarden.sources.tables import read_table, read_tables


def escalation_funnel(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the episodes that reached a last warning, a suspension and beyond, per metric and cohort Monday."""
    stage_thresholds = {
        "reached_last_warning": policy.last_warning_week,
        "reached_suspension": policy.suspension_week,
        "passed_cap": policy.suspension_week + 1,
    }
    return (
        episodes(
            compute_weekly_flags(read_table(spark, data_dir, HISTORY), policy), policy
        )
        .groupBy("metric", F.col("first_monday").alias("cohort_monday"))
        .agg(
            F.count("*").alias("episodes"),
            *[
                F.count_if(F.col("weeks") >= min_weeks).alias(stage)
                for stage, min_weeks in stage_thresholds.items()
            ],
            F.count_if(F.isnull("recovered_on")).alias("still_open"),
        )
    )


def breach_recovery_curve(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute Kaplan-Meier curves per tier and metric: the share of breaches lasting longer than each number of weeks.

    Open episodes are right-censored. Recovery at their current length cannot be observed yet, so they count
    as at risk only for the preceding weeks.
    """
    history_df, sellers_df = read_tables(spark, data_dir, HISTORY, SELLERS)
    group_columns = ["seller_tiering", "metric"]
    durations_df = (
        enrich_sellers(
            episodes(compute_weekly_flags(history_df, policy), policy),
            sellers_df,
            policy,
        )
        .groupBy(*group_columns, F.col("weeks").alias("length"))
        .agg(F.count("*").alias("episodes"), F.count("recovered_on").alias("ended"))
    )
    is_last_week = F.col("weeks") == F.col("length")
    survival = 1 - F.coalesce(F.try_divide("recovered", "at_risk"), F.lit(0.0))
    return (
        durations_df.withColumn("weeks", F.explode(F.sequence(F.lit(1), "length")))
        .repartition(*group_columns)
        .groupBy(*group_columns, "weeks")
        .agg(
            F.sum(
                F.when(is_last_week, F.col("ended")).otherwise(F.col("episodes"))
            ).alias("at_risk"),
            F.sum(F.when(is_last_week, F.col("ended")).otherwise(0)).alias("recovered"),
        )
        .withColumn(
            "still_breaching",
            F.product(survival).over(
                Window.partitionBy(group_columns).orderBy("weeks")
            ),
        )
    )
