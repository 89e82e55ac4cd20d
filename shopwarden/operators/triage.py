"""Derive a follow-up marker, a one-click action link and a response deadline for each logged notice."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwarden.functions import first_match
from shopwarden.functions.dates import add_business_days, add_hours, timestamp_literal
from shopwarden.functions.text import (
    concat_text,
    is_yes,
    or_empty,
    encode_url_component,
)
from shopwarden.operators.requests import LOOKUP, UPDATE
from shopwarden.policy import (
    FIRST_WARNING,
    IN_PROGRESS,
    LAST_WARNING,
    PENDING,
    RESOLVED,
    Desk,
)

# Status markers shown to staff in the logs. Any other status is uppercased and prefixed with the info icon.
NEEDS_RESPONSE_MARKER = "⚠️ NEEDS RESPONSE"
IN_PROGRESS_MARKER = "⏳ IN PROGRESS"
RESOLVED_MARKER = "✅ RESOLVED"
OTHER_STATUS_MARKER = "ℹ️ "


def row_class() -> Column:
    """Return the style class used to display a log row."""
    status = F.col("resolution_status")
    class_rules = [
        (~is_yes("response_received"), "no_response"),
        (status == RESOLVED, "resolved"),
        (status == IN_PROGRESS, "in_progress"),
    ]
    return first_match(class_rules, "other")


def triage_notices(logs: DataFrame) -> DataFrame:
    """Add `action_required` and `row_class`. The resolution status is ignored until a notice is answered."""
    status = or_empty("resolution_status")
    marker_rules = [
        (~is_yes("response_received"), NEEDS_RESPONSE_MARKER),
        (status.isin(PENDING, IN_PROGRESS), IN_PROGRESS_MARKER),
        (status == RESOLVED, RESOLVED_MARKER),
    ]
    marker = first_match(
        marker_rules, concat_text(OTHER_STATUS_MARKER, F.upper(status))
    )
    return logs.withColumns({"action_required": marker, "row_class": row_class()})


def _build_action_url(desk: Desk, action: str, **query_params: Column) -> Column:
    query_parts = [
        concat_text(f"&{name}=", encode_url_component(value))
        for name, value in query_params.items()
    ]
    return concat_text(f"{desk.endpoint()}?action={action}", *query_parts)


def with_next_actions(logs: DataFrame, desk: Desk) -> DataFrame:
    """Add the `link_label` and `url` that advance a notice to its next status, or show its history once resolved."""
    is_unanswered = ~is_yes("response_received")
    is_unresolved = ~F.col("resolution_status").eqNullSafe(RESOLVED)
    seller_id = F.col("seller_id")
    new_status = F.when(is_unanswered, IN_PROGRESS).otherwise(RESOLVED)
    update_url = _build_action_url(
        desk,
        UPDATE,
        sellerId=seller_id,
        emailType=F.col("email_type"),
        status=new_status,
    )
    return logs.withColumns(
        {
            "link_label": first_match(
                [(is_unanswered, "Mark Responded"), (is_unresolved, "Mark Resolved")],
                "View History",
            ),
            "url": F.when(is_unanswered | is_unresolved, update_url).otherwise(
                _build_action_url(desk, LOOKUP, sellerId=seller_id)
            ),
        }
    )


def with_deadline_status(logs: DataFrame, now: datetime, desk: Desk) -> DataFrame:
    """Add the response deadline (`due_at`) and its status as of `now` (`verdict`)."""
    reply_days = {
        FIRST_WARNING: desk.first_warning_reply_days,
        LAST_WARNING: desk.last_warning_reply_days,
    }
    warning_deadlines = [
        (
            F.col("email_type") == notice.email_type,
            add_business_days("sent_at", days, desk.time_zone),
        )
        for notice, days in reply_days.items()
    ]
    due_at = F.col("due_at")
    is_answered = is_yes("response_received")
    responded_at = F.col("responded_at")
    verdict_rules = [
        (due_at.isNull() | (is_answered & responded_at.isNull()), "unknown"),
        (is_answered & (responded_at <= due_at), "on_time"),
        (is_answered, "late"),
        (due_at < timestamp_literal(now), "overdue"),
    ]
    deadlines_df = logs.withColumn(
        "due_at",
        first_match(
            warning_deadlines, add_hours("sent_at", desk.suspension_reply_hours)
        ),
    )
    return deadlines_df.withColumn("verdict", first_match(verdict_rules, "waiting"))
