"""Look up sellers' message and notice history in the ledgers.

History lookups match on the exact trimmed ID, while verification uses the same normalised key as response matching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwarden.functions import first_match, alias_columns
from shopwarden.functions.dates import format_local_time
from shopwarden.functions.ids import ledger_key, normalize_text_id
from shopwarden.functions.ladder import severity_rank
from shopwarden.functions.numbers import format_percent
from shopwarden.functions.text import is_yes, default_if_empty
from shopwarden.operators.joins import skew_join
from shopwarden.operators.ordering import SLICE_COLUMN, OrderedGroups
from shopwarden.policy import NOTICE_TYPES, PENDING, Desk


def filter_by_sellers(ledger: DataFrame, seller_ids: DataFrame) -> DataFrame:
    """Return the ledger rows for the given sellers, with `seller_id` trimmed."""
    return skew_join(
        ledger.withColumn("seller_id", normalize_text_id("seller_id")),
        seller_ids,
        ["seller_id"],
        "left_semi",
    )


def get_known_seller_ids(tracking: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the distinct trimmed seller IDs that appear in the tracking ledger or the notice logs."""
    ids = tracking.select("seller_id").union(logs.select("seller_id"))
    return (
        ids.select(normalize_text_id("seller_id").alias("seller_id"))
        .dropna()
        .distinct()
    )


def _format_time_or_default(timestamp_col: str, default: str, desk: Desk) -> Column:
    return F.coalesce(format_local_time(timestamp_col, desk.time_zone), F.lit(default))


def format_messages(tracking: DataFrame, desk: Desk) -> DataFrame:
    """Format tracking rows for display, with local time strings and defaults for missing values."""
    return tracking.withColumns(
        {
            "sent_text": _format_time_or_default("sent_at", "", desk),
            "opened_text": _format_time_or_default("opened_at", "Not opened", desk),
            "opened": is_yes("opened"),
            "views": F.coalesce("view_count", F.lit(0)),
        }
    )


def format_notices(logs: DataFrame, desk: Desk) -> DataFrame:
    """Format log rows for display, with rates as percentages, local time strings and defaults for missing values."""
    return logs.withColumns(
        {
            "notice_type": first_match(
                (F.col("email_type") == n.email_type, n.title) for n in NOTICE_TYPES
            ),
            "defective_pct": format_percent("defective_rate"),
            "appearance_pct": format_percent("appearance_rate"),
            "sent_text": _format_time_or_default("sent_at", "", desk),
            "response_text": _format_time_or_default(
                "responded_at", "No response", desk
            ),
            "resolution_status": default_if_empty("resolution_status", PENDING),
            "has_notes": F.col("notes") != "",
            "notes": default_if_empty("notes", "No notes"),
        }
    )


def newest_first() -> Column:
    return F.col("sent_at").desc_nulls_last()


def get_numbered_messages(
    tracking: DataFrame, seller_ids: DataFrame, desk: Desk
) -> DataFrame:
    """Return the sellers' formatted messages, with `message_no` numbering them per seller, newest first."""
    seller_groups = OrderedGroups(["seller_id"], [newest_first(), "tracking_id"])
    return format_messages(
        seller_groups.numbered(filter_by_sellers(tracking, seller_ids), "message_no"),
        desk,
    )


def get_numbered_notices(
    logs: DataFrame, seller_ids: DataFrame, desk: Desk
) -> DataFrame:
    """Return the sellers' formatted notices, with `notice_no` numbering them per seller, newest first."""
    seller_groups = OrderedGroups(
        ["seller_id"], [newest_first(), severity_rank("email_type"), "log_row"]
    )
    return format_notices(
        seller_groups.numbered(filter_by_sellers(logs, seller_ids), "notice_no"), desk
    )


def verify_sellers(seller_ids: DataFrame, logs: DataFrame, desk: Desk) -> DataFrame:
    """Report whether each requested ID was ever sent a notice, with each notice's type and date in log order.

    A seller's notices are sorted and formatted in parallel slices, which are only concatenated to build the
    output row. `find_matching_notices` returns the same data as one row per notice.
    """
    requested_ids = seller_ids.withColumn("ledger_key", ledger_key("seller_id"))
    entry = F.struct(
        severity_rank("email_type"),
        "log_row",
        "email_type",
        _format_sent_date(desk).alias("sent_date"),
    )
    sorted_entries = F.sort_array(F.collect_list(entry))
    array_columns = {
        "email_types": sorted_entries["email_type"],
        "sent_dates": sorted_entries["sent_date"],
    }
    slices = (
        _notice_groups_in_log_order()
        .split(_filter_notices_by_sellers(requested_ids, logs))
        .groupBy("ledger_key", SLICE_COLUMN)
        .agg(*alias_columns(**array_columns))
    )
    slices_by_seller = slices.groupBy("ledger_key").agg(
        F.sort_array(F.collect_list(F.struct(SLICE_COLUMN, *array_columns))).alias(
            "slices"
        )
    )
    return requested_ids.join(slices_by_seller, "ledger_key", "left").select(
        "seller_id",
        F.col("slices").isNotNull().alias("seller_exists"),
        *[
            F.coalesce(F.flatten(f"slices.{name}"), F.array()).alias(name)
            for name in array_columns
        ],
    )


def find_matching_notices(
    seller_ids: DataFrame, logs: DataFrame, desk: Desk
) -> DataFrame:
    """Return one row per requested ID and matching notice, with `choice_no` numbering the notices in log order."""
    requested_ids = seller_ids.withColumn("ledger_key", ledger_key("seller_id"))
    numbered_notices = _notice_groups_in_log_order().numbered(
        _filter_notices_by_sellers(requested_ids, logs), "choice_no"
    )
    return skew_join(numbered_notices, requested_ids, ["ledger_key"], "inner").select(
        "seller_id",
        "choice_no",
        "email_type",
        "log_row",
        _format_sent_date(desk).alias("sent_date"),
    )


def _filter_notices_by_sellers(requested_ids: DataFrame, logs: DataFrame) -> DataFrame:
    notices = logs.select(
        ledger_key("seller_id").alias("ledger_key"), "email_type", "log_row", "sent_at"
    )
    return skew_join(notices, requested_ids, ["ledger_key"], "left_semi")


def _notice_groups_in_log_order() -> OrderedGroups:
    return OrderedGroups(["ledger_key"], [severity_rank("email_type"), "log_row"])


def _format_sent_date(desk: Desk) -> Column:
    return _format_time_or_default("sent_at", "Unknown date", desk)
