"""Match logged notices to tracked messages with an as-of join, since the logs have no tracking ID."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwarden.functions import first_match, alias_columns
from shopwarden.functions.ids import ledger_key
from shopwarden.functions.text import null_if_empty, trim_whitespace
from shopwarden.operators.ordering import OrderedGroups
from shopwarden.operators.responses import NOTICE_KEY
from shopwarden.policy import RESOLVED, YES
from shopwarden.sources.tables import union_all

# Maximum delay between registering a message and logging its recipients.
LOGGING_DELAY = timedelta(minutes=10)

_MAILBOX_JOIN_KEYS = ["ledger_key", "email_type", "address"]


def _with_mailbox_keys(df: DataFrame, address_col: str) -> DataFrame:
    key_columns = {
        "ledger_key": ledger_key("seller_id"),
        "address": null_if_empty(trim_whitespace(address_col)),
    }
    return df.withColumns(key_columns).dropna(subset=[*_MAILBOX_JOIN_KEYS, "sent_at"])


def match_notices_to_messages(
    logs: DataFrame, tracking: DataFrame, tolerance: timedelta = LOGGING_DELAY
) -> DataFrame:
    """Return the `tracking_id` and `opened` flag of the matching message for each notice that has one.

    The match is the latest message with the same seller, type and recipient address sent at most `tolerance` before
    the notice. Ties go to the lowest tracking ID. Messages and notices are unioned and scanned in time-ordered
    slices, which avoids a many-to-many join for high-volume sellers.
    """
    recipients = _with_mailbox_keys(
        tracking.withColumn("piece", F.explode(F.split("email", ","))), "piece"
    )
    message = F.struct(
        "sent_at", "tracking_id", F.col("opened").eqNullSafe(YES).alias("opened")
    )
    messages = recipients.groupBy(*_MAILBOX_JOIN_KEYS, "sent_at").agg(
        F.min(message).alias("message")
    )
    notices = _with_mailbox_keys(logs, "email").select(
        *_MAILBOX_JOIN_KEYS, "sent_at", "log_row"
    )
    mailbox_groups = OrderedGroups(
        _MAILBOX_JOIN_KEYS, ["sent_at", F.asc_nulls_first("log_row")]
    )
    return (
        mailbox_groups.with_earlier_max(
            mailbox_groups.split(union_all(messages, notices)),
            "carrier",
            F.col("message"),
        )
        .filter(F.isnotnull("log_row"))
        .filter(
            F.unix_micros("sent_at") - F.unix_micros("carrier.sent_at")
            <= tolerance // timedelta.resolution
        )
        .select(
            *NOTICE_KEY,
            *alias_columns(tracking_id="carrier.tracking_id", opened="carrier.opened"),
        )
    )


def notice_progress(logs: DataFrame, tracking: DataFrame) -> DataFrame:
    """Return every notice with its matching message, if any, and the furthest funnel `stage` it has reached."""
    has_response = F.col("response_received") == YES
    stages = [
        (has_response & (F.col("resolution_status") == RESOLVED), "resolved"),
        (has_response, "answered"),
        (F.isnull("tracking_id"), "untracked"),
        (F.col("opened"), "opened"),
    ]
    return logs.join(
        match_notices_to_messages(logs, tracking), NOTICE_KEY, "left"
    ).select(
        *(
            *NOTICE_KEY,
            "seller_id",
            "email",
            "tracking_id",
            "opened",
            "response_received",
            "resolution_status",
        ),
        first_match(stages, "unopened").alias("stage"),
    )
