"""Merge status updates from links and from staff into the notice logs.

An update identifies a seller and a notice type, not a log row. It is always applied to that seller's
first row in that type's log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwarden.functions import first_match, alias_columns
from shopwarden.functions.dates import local_week
from shopwarden.functions.ids import ledger_key
from shopwarden.functions.ladder import is_email_type
from shopwarden.functions.text import or_empty, trim_whitespace
from shopwarden.operators.joins import skew_join
from shopwarden.operators.ordering import OrderedGroups
from shopwarden.operators.requests import (
    APPLIED,
    INVALID,
    TOO_EARLY,
    UPDATE,
    filter_accepted,
    get_parameter,
    update_values,
)
from shopwarden.policy import NOTICE_TYPES, YES, Desk
from shopwarden.sources.schemas import BOOLEAN, TIMESTAMP, LONG, STRING, build_schema
from shopwarden.sources.tables import union_all

NOTICE_KEY = ["email_type", "log_row"]

# Updates are applied in timestamp order; on a tie, link updates come before staff updates.
_ORDER_FIELDS = {"ts": TIMESTAMP, "by_staff": BOOLEAN, "update_id": LONG}
UPDATE_ORDER = list(_ORDER_FIELDS)

# Aggregated state per notice: the latest update, the latest update with notes, and the update count.
RESPONSE_FIELDS = {
    "last": build_schema(**_ORDER_FIELDS, status=STRING),
    "noted": build_schema(**_ORDER_FIELDS, notes=STRING),
    "updates": LONG,
}

UNKNOWN_SELLER = "unknown_seller"
TYPE_NOT_SENT = "type_not_sent"


def extract_link_updates(requests: DataFrame, desk: Desk) -> DataFrame:
    """Return all update requests, including malformed ones, with the same columns as `normalize_staff_updates`."""
    return requests.filter(get_parameter("action") == UPDATE).select(
        "ts",
        F.lit(False).alias("by_staff"),
        F.col("request_id").alias("update_id"),
        get_parameter("sellerId").alias("seller_id"),
        *alias_columns(**update_values(desk)),
    )


def normalize_staff_updates(manual_updates: DataFrame) -> DataFrame:
    """Trim the free-text fields of manual updates. Unlike link updates, they get no default status or notes."""
    trimmed_cols = [
        or_empty(trim_whitespace(name)).alias(name)
        for name in ("seller_id", "status", "notes")
    ]
    return manual_updates.select(
        "ts", F.lit(True).alias("by_staff"), "update_id", "email_type", *trimmed_cols
    )


def combine_updates(
    requests: DataFrame, manual_updates: DataFrame, desk: Desk
) -> DataFrame:
    return union_all(
        extract_link_updates(requests, desk), normalize_staff_updates(manual_updates)
    )


def _filter_matchable_logs(logs: DataFrame) -> DataFrame:
    """Return rows a response can match. The join key is non-nullable, so joins do not recompute it for a null check."""
    return logs.filter(trim_whitespace("seller_id") != "").withColumn(
        "ledger_key", or_empty(ledger_key("seller_id"))
    )


def get_first_notices(logs: DataFrame) -> DataFrame:
    """Return the `email_type` and `log_row` of the rows a response can update: each seller's first notice per type."""
    return (
        _filter_matchable_logs(logs)
        .groupBy("email_type", "ledger_key")
        .agg(F.min("log_row").alias("log_row"))
        .select(NOTICE_KEY)
    )


def build_response_targets(logs: DataFrame) -> DataFrame:
    """Return one row per notified seller, with the row number and send time of its first notice of each type."""
    first_notice_aggs = []
    for notice in NOTICE_TYPES:
        log_row = F.when(F.col("email_type") == notice.email_type, F.col("log_row"))
        first_notice_aggs += [
            F.min(log_row).alias(f"{notice.stem}_row"),
            F.min_by("sent_at", log_row).alias(f"{notice.stem}_sent"),
        ]
    return (
        _filter_matchable_logs(logs)
        .groupBy("ledger_key")
        .agg(F.lit(True).alias("notified"), *first_notice_aggs)
    )


def _column_for_notice_type(suffix: str) -> Column:
    return first_match(
        (F.col("email_type") == n.email_type, F.col(f"{n.stem}_{suffix}"))
        for n in NOTICE_TYPES
    )


def match_responses(updates: DataFrame, targets: DataFrame) -> DataFrame:
    """Join updates to the output of `build_response_targets`, adding the target `log_row`, if any, and the `outcome`.

    Staff updates distinguish an unknown seller from an unsent notice type; link updates report both as unknown sellers.
    """
    by_staff = F.col("by_staff")
    target_row = _column_for_notice_type("row")
    rejection_rules = [
        (by_staff & (F.col("seller_id") == ""), "no_seller_id"),
        (
            ~by_staff
            & ((or_empty("seller_id") == "") | (or_empty("email_type") == "")),
            INVALID,
        ),
        (~by_staff & ~is_email_type("email_type"), "unknown_type"),
        (by_staff & F.col("notified") & target_row.isNull(), TYPE_NOT_SENT),
        (target_row.isNull(), UNKNOWN_SELLER),
        (F.col("status") == "", "no_status"),
        (F.col("ts") < _column_for_notice_type("sent"), TOO_EARLY),
    ]
    keyed_updates = updates.withColumn("ledger_key", ledger_key("seller_id"))
    return skew_join(keyed_updates, targets, ["ledger_key"]).select(
        *updates.columns,
        target_row.alias("log_row"),
        first_match(rejection_rules, APPLIED).alias("outcome"),
    )


def with_response_fields(updates: DataFrame) -> DataFrame:
    """Add the `RESPONSE_FIELDS` columns to each individual update, ready for aggregation."""
    notes_struct = F.when(F.col("notes") != "", F.struct(*UPDATE_ORDER, "notes"))
    return updates.withColumns(
        {
            "last": F.struct(*UPDATE_ORDER, "status"),
            "noted": notes_struct,
            "updates": F.lit(1),
        }
    )


def aggregate_responses(
    responses: DataFrame, key_cols: Sequence[str] = NOTICE_KEY
) -> DataFrame:
    """Aggregate to one response per notice. Incremental aggregation matches a full recompute, even with late data."""
    return responses.groupBy(*key_cols).agg(
        *alias_columns(
            last=F.max("last"), noted=F.max("noted"), updates=F.sum("updates")
        )
    )


def apply_responses(logs: DataFrame, responses: DataFrame) -> DataFrame:
    """Apply responses to the notice logs. Any status, even 'Pending', counts as a response."""
    updated_columns = {
        "responded_at": F.coalesce("last.ts", "responded_at"),
        "response_received": F.when(F.col("last").isNotNull(), YES).otherwise(
            F.col("response_received")
        ),
        "resolution_status": F.coalesce("last.status", "resolution_status"),
        "notes": F.coalesce("noted.notes", "notes"),
    }
    return (
        logs.join(aggregate_responses(responses), NOTICE_KEY, "left")
        .withColumns(updated_columns)
        .select(logs.columns)
    )


def build_status_timeline(matched_updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per notice and run of the same status, valid until the next run starts."""
    notice_groups = OrderedGroups(NOTICE_KEY, UPDATE_ORDER)
    updates = notice_groups.split(
        filter_accepted(matched_updates).select(*NOTICE_KEY, *UPDATE_ORDER, "status")
    )
    updates = notice_groups.with_earlier_max(
        updates, "previous", F.struct(*UPDATE_ORDER, "status")
    )
    is_run_start = ~F.col("status").eqNullSafe(F.col("previous.status"))
    updates = notice_groups.with_running_sum(updates, "run", is_run_start.cast("int"))
    # The update that starts a run also closes the previous one, so it is exploded into both versions.
    affected_versions = F.sequence(
        F.col("run") - (is_run_start & (F.col("run") > 1)).cast("int"), F.col("run")
    )
    belongs_to_version = F.col("run") == F.col("version")
    return (
        updates.withColumn("version", F.explode(affected_versions))
        .groupBy(*NOTICE_KEY, "version")
        .agg(
            F.min(F.when(belongs_to_version, F.col("status"))).alias("status"),
            F.count_if(belongs_to_version).alias("updates"),
            F.min(F.when(belongs_to_version, F.col("ts"))).alias("valid_from"),
            F.min(F.when(~belongs_to_version, F.col("ts"))).alias("valid_to"),
        )
    )


def find_misdirected_updates(
    matched_updates: DataFrame, logs: DataFrame, desk: Desk
) -> DataFrame:
    """Return accepted updates made after the seller was sent the same notice type again in a later week.

    Each seller's notices are deduplicated to one entry per week to keep the array that each update scans small.
    """
    notices = (
        _filter_matchable_logs(logs)
        .dropna(subset="sent_at")
        .withColumn("week", local_week("sent_at", desk.time_zone))
    )
    send_history = (
        notices.groupBy("email_type", "ledger_key", "week")
        .agg(F.min("log_row").alias("log_row"), F.min("sent_at").alias("sent_at"))
        .groupBy("email_type", "ledger_key")
        .agg(
            F.min("log_row").alias("log_row"),
            F.min_by("week", "log_row").alias("changed_week"),
            F.collect_list(F.struct("week", "log_row", "sent_at")).alias("sends"),
        )
    )
    return (
        skew_join(filter_accepted(matched_updates), send_history, NOTICE_KEY, "inner")
        .withColumn(
            "meant",
            F.array_max(F.filter("sends", lambda send: send.sent_at <= F.col("ts"))),
        )
        .filter(F.col("meant.week") > F.col("changed_week"))
        .select(
            F.when(F.col("by_staff"), "staff").otherwise("link").alias("source"),
            "update_id",
            "email_type",
            F.col("log_row").alias("changed_row"),
            F.col("meant.log_row").alias("meant_row"),
            F.floor(F.datediff("meant.week", "changed_week") / 7).alias("weeks_apart"),
        )
    )
