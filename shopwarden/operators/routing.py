"""Route sheet rows for dispatch: assign outcomes, then build messages and their ledger rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwarden.functions import first_match, alias_columns
from shopwarden.functions.addresses import count_valid_addresses, is_valid_address
from shopwarden.functions.dates import timestamp_literal
from shopwarden.functions.ids import deterministic_id
from shopwarden.functions.ladder import is_email_type, notice_count_aggregates
from shopwarden.functions.numbers import plain_decimal, plain_integer
from shopwarden.functions.text import trim_whitespace
from shopwarden.operators.sheet import (
    get_data_rows,
    get_complete_rows,
    has_all_columns,
    sheet_week,
    with_named_cells,
)
from shopwarden.policy import NO, NO_ACTION, PENDING, Desk
from shopwarden.sources.schemas import MESSAGES, REPORT_METRICS, TRACKING

SHORT_ROW = "short_row"
NO_EMAIL = "no_email"
NO_ACTION_DUE = "no_action"
ERROR = "error"
SENT = "sent"

# Deduplication key: sheet rows that match on these columns produce a single message.
MESSAGE_KEY = ("date_kpi", "seller_id", "final_email_action", "email")


def route_dispatch(sheet: DataFrame) -> DataFrame:
    """Add each data row's `outcome`, with a `reason` for errors and `email_type` and `recipients` for sent rows.

    The address is checked before the action so that missing contact details are reported early.
    """
    action = F.col("final_email_action")
    outcome = F.col("outcome")
    error_reason = first_match(
        [
            (~is_email_type(action), "unknown_action"),
            (F.col("valid") == 0, "no_valid_address"),
        ]
    )
    outcome_rules = [
        (~has_all_columns(), SHORT_ROW),
        (F.col("email") == "", NO_EMAIL),
        (action.isin("", NO_ACTION), NO_ACTION_DUE),
        (error_reason.isNotNull(), ERROR),
    ]
    return (
        get_data_rows(sheet)
        .withColumn("valid", count_valid_addresses("email"))
        .withColumn("outcome", first_match(outcome_rules, SENT))
        .select(
            *sheet.columns,
            "outcome",
            F.when(outcome == ERROR, error_reason).alias("reason"),
            F.when(outcome == SENT, action).alias("email_type"),
            F.when(outcome == SENT, F.col("valid")).otherwise(0).alias("recipients"),
        )
    )


def is_rejected_row() -> Column:
    return F.col("outcome").isin(SHORT_ROW, NO_EMAIL, ERROR)


def rejected_rows(routed: DataFrame) -> DataFrame:
    """Return the rows that need manual correction before they can be sent, with the rejection reason."""
    rejection_cols = alias_columns(
        reason=F.coalesce("reason", "outcome"), sheet_week=sheet_week()
    )
    return routed.filter(is_rejected_row()).select("row_no", "cells", *rejection_cols)


def compute_dispatch_stats(routed: DataFrame) -> DataFrame:
    """Return a single row of counters. They count sheet rows, including duplicates, not messages or recipients."""
    outcome = F.col("outcome")
    return routed.agg(
        F.count("*").alias("processed"),
        F.count_if(outcome == SENT).alias("emails_sent"),
        *notice_count_aggregates("email_type"),
        F.count_if(outcome == ERROR).alias("errors"),
        F.count_if(outcome == NO_EMAIL).alias("skipped_no_email"),
    )


def compute_readiness_counts(sheet: DataFrame) -> DataFrame:
    """Return a single row counting the rows that require action, and how many of those have a non-empty `email`."""
    return (
        get_complete_rows(sheet)
        .filter(~F.col("final_email_action").isin("", NO_ACTION))
        .agg(
            F.count("*").alias("need_action"),
            *notice_count_aggregates("final_email_action"),
            F.count_if(F.col("email") != "").alias("with_email"),
            F.count_if(F.col("email") == "").alias("missing_email"),
        )
    )


def assign_tracking_ids(sheet: DataFrame, desk: Desk) -> DataFrame:
    """Assign a `tracking_id` to each row that requires a notice and has a non-empty `email`, valid or not.

    The ID is a hash of the message key, so duplicate or re-dispatched rows get the same ID.
    """
    eligible_rows = get_complete_rows(sheet).filter(
        is_email_type("final_email_action") & (F.col("email") != "")
    )
    return eligible_rows.select(
        deterministic_id(F.lit(desk.id_salt), *map(F.col, MESSAGE_KEY)).alias(
            "tracking_id"
        ),
        "row_no",
        "cells",
    )


def build_messages(sheet: DataFrame, sent_at: datetime, desk: Desk) -> DataFrame:
    """Build one row per message in the `MESSAGES` schema. Duplicates keep the row with the lowest `row_no`."""
    deduplicated = (
        assign_tracking_ids(sheet, desk)
        .groupBy("tracking_id")
        .agg(
            F.min("row_no").alias("row_no"), F.min_by("cells", "row_no").alias("cells")
        )
    )
    message_columns = {
        "date_text": F.col("date_kpi"),
        "email_type": F.col("final_email_action"),
        "sent_at": timestamp_literal(sent_at),
    }
    for name, metric_cols in REPORT_METRICS.items():
        message_columns |= {
            f"{name}_rate": plain_decimal(metric_cols.rate),
            f"{name}_label": F.col(metric_cols.label),
            metric_cols.weeks: plain_integer(metric_cols.weeks),
        }
    return (
        with_named_cells(deduplicated)
        .withColumns({**message_columns, "sheet_week": sheet_week()})
        .select(MESSAGES.columns)
    )


def explode_recipients(df: DataFrame) -> DataFrame:
    """Explode the comma-separated `email` into one row per `recipient`, with a 0-based `recipient_pos` and `is_valid`."""
    return (
        df.select(
            "*", F.posexplode(F.split("email", ",")).alias("recipient_pos", "recipient")
        )
        .withColumn("recipient", trim_whitespace("recipient"))
        .withColumn("is_valid", is_valid_address("recipient"))
    )


def get_valid_recipients(df: DataFrame) -> DataFrame:
    return explode_recipients(df).filter("is_valid").drop("is_valid")


def build_tracking_entries(messages: DataFrame) -> DataFrame:
    """Build one unopened ledger row per message. Undeliverable messages are included, which lowers the open rate."""
    initial_state = {
        "opened_at": F.lit(None).cast("timestamp"),
        "opened": F.lit(NO),
        "view_count": F.lit(0).cast("bigint"),
    }
    return messages.withColumns(initial_state).select(TRACKING.columns)


def build_log_entries(recipients: DataFrame) -> DataFrame:
    """Build one pending log row per recipient, preserving the metric values as of send time."""
    return recipients.withColumns(
        {
            "email": F.col("recipient"),
            "responded_at": F.lit(None).cast("timestamp"),
            "response_received": F.lit(NO),
            "resolution_status": F.lit(PENDING),
            "notes": F.lit(""),
        }
    )
