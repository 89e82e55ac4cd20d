"""Audit suspended sellers for reinstatement and for evading escalation via linked accounts or streak resets."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwarden.functions import first_match, alias_columns
from shopwarden.functions.dates import add_hours, timestamp_literal, local_date
from shopwarden.functions.ids import shown_id, normalize_text_id
from shopwarden.functions.ladder import any_breach
from shopwarden.operators.directory import clean_contacts
from shopwarden.operators.links import compute_hop_distances, find_seller_groups
from shopwarden.operators.snapshots import compute_flags_by_display_id
from shopwarden.operators.streaks import notices_due
from shopwarden.policy import (
    DEFAULT_DESK,
    DEFAULT_POLICY,
    DEFAULT_RUN_AT,
    FIRST_WARNING,
    SUSPENSION,
    Desk,
    Policy,
)
from shopwarden.sources.schemas import CONTACTS, HISTORY, LOGS
from shopwarden.sources.tables import read_ledger, read_table


def linked_seller_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components by shared email address to identify shops with the same operator."""
    return find_seller_groups(read_table(spark, data_dir, CONTACTS))


def hops_to_suspended_seller(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Find accounts a currently suspended seller could still trade through, with hop counts over shared addresses."""
    contacts = read_table(spark, data_dir, CONTACTS)
    active_suspensions = (
        read_ledger(spark, ledger_dir or data_dir, LOGS[SUSPENSION])
        .filter(
            F.col("sent_at")
            >= timestamp_literal(run_at - timedelta(days=desk.suspension_days))
        )
        .select(normalize_text_id("seller_id").alias("shown_id"))
        .distinct()
    )
    sellers = clean_contacts(contacts).select("seller_id").distinct()
    suspended_sellers = sellers.withColumn("shown_id", shown_id("seller_id")).join(
        active_suspensions, "shown_id", "left_semi"
    )
    return compute_hop_distances(suspended_sellers, contacts).withColumnRenamed(
        "nearest", "nearest_suspended"
    )


def relapse_after_suspension(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Sellers that were due a first warning again after a suspension, which one clean week makes the ladder forget."""
    kpi_date = F.col("date_kpi")
    action = F.col("final_action")
    is_suspension = action == SUSPENSION.email_type
    is_relapse = (action == FIRST_WARNING.email_type) & (
        kpi_date > F.col("first_suspension")
    )
    return (
        notices_due(read_table(spark, data_dir, HISTORY), policy)
        .withColumn(
            "first_suspension",
            F.min(F.when(is_suspension, kpi_date)).over(
                Window.partitionBy(*policy.seller_key)
            ),
        )
        .groupBy(*policy.seller_key, "first_suspension")
        .agg(
            F.min(F.when(is_relapse, kpi_date)).alias("first_relapse"),
            F.count_if(is_relapse).alias("relapses"),
            F.count_if(is_suspension).alias("suspensions"),
        )
        .filter(F.col("relapses") > 0)
    )


def reinstatement_review(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    policy: Policy = DEFAULT_POLICY,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Check whether each suspended seller has completed the minimum suspension period and is no longer in breach.

    Uses the latest Monday snapshot since the suspension began. A seller with no deliveries has no evidence to review.
    """
    suspended_sellers = (
        read_ledger(spark, ledger_dir or data_dir, LOGS[SUSPENSION])
        .filter(F.col("sent_at") <= timestamp_literal(run_at))
        .groupBy(normalize_text_id("seller_id").alias("seller_id"))
        .agg(
            add_hours(F.max("sent_at"), desk.suspension_starts_hours).alias(
                "suspended_at"
            )
        )
        .dropna()
        .withColumn(
            "earliest_return_at", add_hours("suspended_at", 24 * desk.suspension_days)
        )
    )
    history = read_table(spark, data_dir, HISTORY).filter(
        F.col("date_kpi") <= desk.date_at(run_at)
    )
    snapshot = F.struct(
        "date_kpi", *policy.rates, "delivered", any_breach(policy).alias("breaching")
    )
    latest_df = (
        compute_flags_by_display_id(history, policy)
        .groupBy("seller_id")
        .agg(F.max(snapshot).alias("latest"))
    )
    review_snapshot = F.when(
        F.col("latest.date_kpi") > local_date("suspended_at", desk.time_zone),
        F.col("latest"),
    )
    verdict_rules = [
        (F.col("earliest_return_at") > timestamp_literal(run_at), "too_soon"),
        (F.coalesce(review_snapshot["delivered"], F.lit(0)) <= 0, "no_evidence"),
        (review_snapshot["breaching"], "still_breaching"),
    ]
    review_columns = alias_columns(
        review_date=review_snapshot["date_kpi"],
        **{rate: review_snapshot[rate] for rate in policy.rates},
    )
    verdict = first_match(verdict_rules, "eligible").alias("verdict")
    return suspended_sellers.join(latest_df, "seller_id", "left").select(
        *suspended_sellers.columns, *review_columns, verdict
    )
