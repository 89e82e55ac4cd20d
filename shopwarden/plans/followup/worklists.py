"""Worklists of notices that need staff attention."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwarden.functions import first_match, alias_columns
from shopwarden.functions.ids import normalize_text_id
from shopwarden.functions.text import is_yes
from shopwarden.operators.rendering import suspension_schedule
from shopwarden.operators.responses import NOTICE_KEY
from shopwarden.operators.triage import (
    with_next_actions,
    triage_notices,
    with_deadline_status,
)
from shopwarden.policy import (
    DEFAULT_DESK,
    DEFAULT_RUN_AT,
    EMAIL_TYPES,
    RESOLVED,
    SUSPENSION,
    Desk,
)
from shopwarden.session import resolve_output_folder
from shopwarden.sources.schemas import LOGS
from shopwarden.sources.sinks import publish
from shopwarden.sources.tables import (
    read_all_ledgers,
    read_ledger,
    read_logs,
    union_all,
)


def response_triage(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Label each logged notice with its required follow-up and publish the triaged logs."""
    triaged_logs = triage_notices(read_logs(spark, data_dir))
    published = publish(
        triaged_logs,
        resolve_output_folder(spark, output_dir),
        "triaged_logs",
        partition_by=["email_type"],
    )
    return published.select(*NOTICE_KEY, "seller_id", "action_required", "row_class")


def quick_action_links(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Add a next-action link to each logged notice and publish the result. Requires a base URL."""
    logs_with_links = with_next_actions(read_logs(spark, data_dir), desk)
    published = publish(
        logs_with_links,
        resolve_output_folder(spark, output_dir),
        "linked_logs",
        partition_by=["email_type"],
    )
    return published.select(*NOTICE_KEY, "link_label", "url")


def response_deadline_watch(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = DEFAULT_RUN_AT,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Report whether each notice was answered by its deadline, is still pending or is overdue."""
    return with_deadline_status(read_logs(spark, data_dir), run_at, desk).select(
        *NOTICE_KEY, "due_at", "verdict"
    )


def suspension_deadlines(
    spark: SparkSession, data_dir: str, *, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Return the suspension start and appeal deadline for each suspension notice."""
    schedule_columns = alias_columns(**suspension_schedule("sent_at", desk))
    return read_ledger(spark, data_dir, LOGS[SUSPENSION]).select(
        "log_row", "seller_id", *schedule_columns
    )


def seller_case_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize messages, opens, highest escalation stage and unanswered notices, one row per notified seller."""
    tracking, logs = read_all_ledgers(spark, data_dir)
    is_notice = F.col("log_row").isNotNull()
    is_answered = is_yes("response_received")
    stage_rules = [
        (F.bool_or(is_notice & (F.col("email_type") == name)), name)
        for name in reversed(EMAIL_TYPES)
    ]
    return (
        union_all(tracking, logs)
        .withColumn("seller_id", normalize_text_id("seller_id"))
        .dropna(subset="seller_id")
        .groupBy("seller_id")
        .agg(
            F.count_if(~is_notice).alias("messages"),
            F.count_if(is_yes("opened")).alias("opened_messages"),
            F.count_if(is_notice).alias("notices"),
            F.count_if(is_answered).alias("answered"),
            F.count_if(is_answered & (F.col("resolution_status") == RESOLVED)).alias(
                "resolved"
            ),
            first_match(stage_rules).alias("furthest_stage"),
            F.max("sent_at").alias("last_sent_at"),
            F.min(F.when(is_notice & ~is_answered, F.col("sent_at"))).alias(
                "oldest_unanswered_at"
            ),
        )
    )
