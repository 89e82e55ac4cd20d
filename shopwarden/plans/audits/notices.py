"""Reconcile the notices that were due with the sends recorded in the ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwarden.functions import first_match
from shopwarden.functions.addresses import count_valid_addresses
from shopwarden.functions.dates import local_date, local_week, seconds_between
from shopwarden.functions.ids import ledger_key, shown_id, normalize_text_id
from shopwarden.functions.ladder import is_email_type, severity_rank
from shopwarden.functions.text import or_empty, trim_whitespace
from shopwarden.operators.directory import clean_contacts
from shopwarden.operators.engagement import with_send_week
from shopwarden.operators.joins import skew_join
from shopwarden.operators.ordering import OrderedGroups
from shopwarden.operators.responses import (
    combine_updates,
    match_responses,
    find_misdirected_updates,
    build_response_targets,
)
from shopwarden.operators.routing import get_valid_recipients
from shopwarden.operators.streaks import notices_due
from shopwarden.policy import (
    DEFAULT_DESK,
    DEFAULT_POLICY,
    FIRST_WARNING,
    LAST_WARNING,
    SUSPENSION,
    Desk,
    Policy,
)
from shopwarden.sources.schemas import (
    CONTACTS,
    HISTORY,
    MANUAL_UPDATES,
    REQUESTS,
    TRACKING,
)
from shopwarden.sources.tables import (
    read_all_ledgers,
    read_ledger,
    read_logs,
    read_table,
    read_tables,
    union_all,
)


def _count_rows_per_source(key_columns: list[str], **sources: DataFrame) -> DataFrame:
    """Count each source's rows for every key found in any source. A union and one aggregation avoid a join."""
    union_df = union_all(
        *[df.select(*key_columns, F.lit(1).alias(name)) for name, df in sources.items()]
    )
    return union_df.groupBy(key_columns).agg(
        *[F.count(name).alias(name) for name in sources]
    )


def unreachable_sellers(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return sellers that were due notices but have no valid email address, with the reason."""
    history, contacts = read_tables(spark, data_dir, HISTORY, CONTACTS)
    address_stats = (
        clean_contacts(contacts)
        .groupBy("seller_id")
        .agg(
            F.bool_or(or_empty("email") != "").alias("has_text"),
            F.sum(count_valid_addresses("email")).alias("valid"),
        )
    )
    reason = first_match(
        [(F.isnull("valid"), "no_contact"), (F.col("has_text"), "invalid_address")],
        "no_email",
    )
    return (
        notices_due(history, policy)
        .groupBy(*policy.seller_key)
        .agg(F.count("*").alias("notices_due"), F.max("date_kpi").alias("last_due"))
        .join(address_stats, "seller_id", "left")
        .filter(F.coalesce("valid", F.lit(0)) == 0)
        .select(*policy.seller_key, reason.alias("reason"), "notices_due", "last_due")
    )


def notice_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Reconcile the notices due each week with the messages in the tracking ledger, matching on display ID."""
    history = read_table(spark, data_dir, HISTORY)
    tracking = read_ledger(spark, ledger_dir or data_dir, TRACKING)
    due_df = notices_due(history, policy).withColumns(
        {
            "week_monday": F.col("date_kpi"),
            "seller_id": shown_id("seller_id"),
            "email_type": F.col("final_action"),
        }
    )
    sent_df = with_send_week(tracking.dropna(subset="seller_id"), desk).withColumns(
        {"week_monday": F.col("send_week"), "seller_id": trim_whitespace("seller_id")}
    )
    verdict = first_match(
        [(F.col("messages") == 0, "not_sent"), (F.col("sellers_due") == 0, "not_due")],
        "matched",
    )
    counts = _count_rows_per_source(
        ["week_monday", "seller_id", "email_type"], sellers_due=due_df, messages=sent_df
    )
    return counts.withColumn("verdict", verdict)


def duplicate_sends(
    spark: SparkSession, data_dir: str, *, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Return messages that duplicate an earlier one with the same week, type, seller and address list."""
    dedup_key = ["seller_id", "send_week", "email_type", "email"]
    messages = (
        read_ledger(spark, data_dir, TRACKING)
        .withColumns(
            {
                "seller_id": normalize_text_id("seller_id"),
                "send_week": local_week("sent_at", desk.time_zone),
            }
        )
        .dropna(subset=dedup_key)
    )
    duplicate_groups = (
        messages.groupBy(dedup_key)
        .agg(
            F.min(F.struct("sent_at", "tracking_id")).alias("original"),
            F.count("*").alias("sends"),
        )
        .filter(F.col("sends") > 1)
    )
    return (
        skew_join(messages, duplicate_groups, dedup_key, "inner")
        .filter(F.col("tracking_id") != F.col("original.tracking_id"))
        .select(
            "tracking_id",
            "seller_id",
            "email_type",
            "send_week",
            F.col("original.tracking_id").alias("original_id"),
            seconds_between("original.sent_at", "sent_at").alias("seconds_after"),
        )
    )


def ledger_consistency(
    spark: SparkSession, data_dir: str, *, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Detect partial writes by finding recipients whose tracked and logged notice counts differ for a day."""
    tracking, logs = read_all_ledgers(spark, data_dir)

    def normalize_ledger(ledger: DataFrame) -> DataFrame:
        keys = {
            "seller_id": normalize_text_id("seller_id"),
            "send_date": local_date("sent_at", desk.time_zone),
        }
        return (
            ledger.filter(is_email_type("email_type"))
            .withColumns(keys)
            .dropna(subset=list(keys))
        )

    counts = _count_rows_per_source(
        ["seller_id", "email_type", "send_date", "recipient"],
        tracked=get_valid_recipients(normalize_ledger(tracking)),
        logged=normalize_ledger(logs).withColumn(
            "recipient", or_empty(trim_whitespace("email"))
        ),
    )
    return counts.filter(F.col("tracked") != F.col("logged"))


def misdirected_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger_dir: str | None = None,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Return responses that are matched to a seller's first notice but most likely answer a later one.

    The later notice, `meant_row`, remains unanswered in the log, so the seller appears overdue.
    """
    logs = read_logs(spark, ledger_dir or data_dir)
    updates = combine_updates(
        *read_tables(spark, data_dir, REQUESTS, MANUAL_UPDATES), desk
    )
    return find_misdirected_updates(
        match_responses(updates, build_response_targets(logs)), logs, desk
    )


def suspension_due_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each suspension notice followed a last warning, and that in turn a first warning.

    All three logs are walked once in time order per seller, so notices are never paired with each other.
    """
    email_type = F.col("email_type")
    sent_at = F.col("sent_at")
    is_suspension = email_type == SUSPENSION.email_type
    has_timestamp_and_key = sent_at.isNotNull() & (F.col("ledger_key") != "")
    notices = (
        read_logs(spark, data_dir)
        .select(
            "email_type",
            "log_row",
            "seller_id",
            "sent_at",
            or_empty(ledger_key("seller_id")).alias("ledger_key"),
        )
        .filter(is_suspension | has_timestamp_and_key)
    )
    # Break timestamp ties by descending severity, so a warning counts only if it is strictly earlier.
    seller_groups = OrderedGroups(
        ["ledger_key"], ["sent_at", severity_rank(email_type).desc(), "log_row"]
    )
    first_warning = F.when(email_type == FIRST_WARNING.email_type, sent_at)
    last_warning = F.when(
        email_type == LAST_WARNING.email_type, F.struct("sent_at", "first_warning")
    )
    enriched_df = seller_groups.with_earlier_max(
        seller_groups.split(notices), "first_warning", first_warning
    )
    enriched_df = seller_groups.with_earlier_max(
        enriched_df, "last_warning", last_warning
    )

    has_last_warning = F.isnotnull("last_warning")
    first_warning_at = F.when(
        has_last_warning, F.col("last_warning.first_warning")
    ).otherwise(F.col("first_warning"))
    has_first_warning = first_warning_at.isNotNull()
    verdict_rules = [
        (~has_timestamp_and_key, "unknown"),
        (has_first_warning & has_last_warning, "complete"),
        (has_first_warning, "no_last_warning"),
        (has_last_warning, "no_first_warning"),
    ]
    return enriched_df.filter(is_suspension).select(
        "log_row",
        "seller_id",
        first_warning_at.alias("first_warning_at"),
        F.col("last_warning.sent_at").alias("last_warning_at"),
        first_match(verdict_rules, "no_warning").alias("verdict"),
    )
