"""Streaming jobs that maintain email opens, responses and unopened-notice alerts."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopwarden.functions import alias_columns, record
from shopwarden.functions.dates import add_hours, timestamp_literal
from shopwarden.operators.opens import match_opens, aggregate_opens, with_open_state
from shopwarden.operators.requests import extract_open_hits
from shopwarden.operators.responses import (
    NOTICE_KEY,
    with_response_fields,
    aggregate_responses,
    extract_link_updates,
    match_responses,
    build_response_targets,
)
from shopwarden.policy import DEFAULT_DESK, DEFAULT_RUN_AT, Desk
from shopwarden.session import resolve_output_folder, state_off_heap
from shopwarden.sources.keyed import TOMBSTONE_COLUMN, KeyedTable
from shopwarden.sources.schemas import (
    BOOLEAN,
    TIMESTAMP,
    LONG,
    REQUESTS,
    STRING,
    TRACKING,
    Table,
    build_schema,
)
from shopwarden.sources.tables import read_logs, require_unmerged, union_all
from shopwarden.streaming.feeds import FileFeed, drain_feed
from shopwarden.streaming.intake import EventIngestor, ChainedQueries
from shopwarden.streaming.state import create_upsert_writer

_OPEN_STATE_FIELDS = {"opened": STRING, "opened_at": TIMESTAMP, "view_count": LONG}


def get_opens_ingestor(spark: SparkSession, state_dir: str) -> EventIngestor:
    """Return the ingestor for tracking pixel hits. Hits on unknown messages or before the send time are quarantined."""
    hits_table = Table(
        "opens", build_schema(request_id=LONG, ts=TIMESTAMP, tracking_id=STRING)
    )
    return EventIngestor(
        spark, str(state_dir), hits_table, "request_id", _OPEN_STATE_FIELDS
    )


def get_updates_ingestor(spark: SparkSession, state_dir: str) -> EventIngestor:
    """Return the ingestor for status updates submitted by link. Updates with no matching notice are quarantined."""
    string_fields = dict.fromkeys(
        ["seller_id", "email_type", "status", "notes"], STRING
    )
    updates_table = Table(
        "updates",
        build_schema(update_id=LONG, ts=TIMESTAMP, by_staff=BOOLEAN, **string_fields),
    )
    return EventIngestor(
        spark, str(state_dir), updates_table, "update_id", {"log_row": LONG}
    )


def get_open_state_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    """Return the table holding the open state of each message with at least one hit."""
    return KeyedTable(
        spark,
        state_dir,
        Table("open_state", build_schema(tracking_id=STRING, **_OPEN_STATE_FIELDS)),
        ["tracking_id"],
    )


def get_response_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    """Return the table holding the latest response for each updated notice."""
    response_fields = {
        "responded_at": TIMESTAMP,
        "resolution_status": STRING,
        "notes": STRING,
    }
    schema = build_schema(
        email_type=STRING, log_row=LONG, updates=LONG, **response_fields
    )
    return KeyedTable(spark, state_dir, Table("response_state", schema), NOTICE_KEY)


def get_alert_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    """Return the table of messages with no on-time open so far. A row becomes an alert once its deadline passes."""
    schema = build_schema(
        tracking_id=STRING, seller_id=STRING, email_type=STRING, deadline=TIMESTAMP
    )
    return KeyedTable(
        spark, state_dir, Table("unopened_notices", schema), ["tracking_id"]
    )


def follow_opens(
    spark: SparkSession, feed: FileFeed, ledger_dir: str, state_dir: str
) -> ChainedQueries:
    """Join hits to five ledger columns and aggregate the first open time and view count per message.

    Ledger files are listed only at startup. Hits on a message registered later stay in quarantine
    and are counted after the next restart.
    """
    require_unmerged(spark, ledger_dir)
    match_events = partial(
        match_opens,
        tracking=FileFeed(ledger_dir).so_far(spark, TRACKING),
        keep=list(_OPEN_STATE_FIELDS),
    )

    def build_writer(hits_df: DataFrame) -> DataStreamWriter:
        opens_df = aggregate_opens(
            hits_df,
            *[F.max_by(name, "request_id").alias(name) for name in _OPEN_STATE_FIELDS],
        )
        return create_upsert_writer(
            with_open_state(opens_df), get_open_state_table(spark, state_dir)
        )

    return get_opens_ingestor(spark, state_dir).follow(
        feed, extract_open_hits(feed.read(spark, REQUESTS)), match_events, build_writer
    )


def stream_open_tracking(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Process available hits and return the open time and view count of each message with at least one hit."""
    folder = resolve_output_folder(spark, output_dir)
    start_queries = partial(
        follow_opens, spark, ledger_dir=ledger_dir or data_dir, state_dir=folder
    )
    drain_feed(
        spark, FileFeed(data_dir), [REQUESTS], lambda feed: start_queries(feed).tallying
    )
    return get_open_state_table(spark, folder).read()


def follow_responses(
    spark: SparkSession,
    feed: FileFeed,
    ledger_dir: str,
    state_dir: str,
    desk: Desk = DEFAULT_DESK,
) -> ChainedQueries:
    """Join updates to their target notices and aggregate the count and the latest update by event time per notice.

    A late-arriving update is counted but cannot overwrite a newer one. Log files are listed only at
    startup, so updates to a notice logged later are applied after the next restart.
    """
    match_events = partial(
        match_responses, targets=build_response_targets(read_logs(spark, ledger_dir))
    )

    def build_writer(updates_df: DataFrame) -> DataStreamWriter:
        latest_columns = alias_columns(
            responded_at="last.ts", resolution_status="last.status", notes="noted.notes"
        )
        responses_df = aggregate_responses(with_response_fields(updates_df)).select(
            *NOTICE_KEY, "updates", *latest_columns
        )
        return create_upsert_writer(responses_df, get_response_table(spark, state_dir))

    return get_updates_ingestor(spark, state_dir).follow(
        feed,
        extract_link_updates(feed.read(spark, REQUESTS), desk),
        match_events,
        build_writer,
    )


def stream_response_status(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger_dir: str | None = None,
    output_dir: str | None = None,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Process available link updates and return each updated notice's latest status, regardless of arrival order."""
    folder = resolve_output_folder(spark, output_dir)
    start_queries = partial(
        follow_responses,
        spark,
        ledger_dir=ledger_dir or data_dir,
        state_dir=folder,
        desk=desk,
    )
    drain_feed(
        spark, FileFeed(data_dir), [REQUESTS], lambda feed: start_queries(feed).tallying
    )
    return get_response_table(spark, folder).read()


def _aggregate_messages_and_hits(
    messages_df: DataFrame, hits_df: DataFrame, period: timedelta
) -> DataFrame:
    """Aggregate the first `message`, `last_hit` and `next_hit` per ID and tumbling `interval` of length `period`.

    A deadline falls in the interval after the send, so if any hit is on time, either the send interval's `last_hit`
    or the `next_hit` after it is. The row with a null interval holds each ID's earliest message overall.
    """
    period_micros = max(period // timedelta.resolution, 1)

    def get_interval_index(ts_column: str) -> Column:
        return F.call_function(
            "div",
            F.unix_micros(ts_column) - F.pmod(F.unix_micros(ts_column), period_micros),
            F.lit(period_micros),
        )

    message = F.struct("sent_at", "deadline", "seller_id", "email_type")
    message_columns = alias_columns(
        interval=F.explode(F.array(get_interval_index("sent_at"), F.lit(None))),
        message=message,
    )
    hit_interval = get_interval_index("ts")
    interval = F.col("interval")
    hit_ts = F.col("ts")
    hit_columns = alias_columns(
        last_hit=F.when(interval == hit_interval, hit_ts),
        next_hit=F.when(interval < hit_interval, hit_ts),
    )
    hits_df = hits_df.withColumn(
        "interval", F.explode(F.array(hit_interval, hit_interval - 1, F.lit(None)))
    )
    return (
        union_all(
            messages_df.select("tracking_id", *message_columns),
            hits_df.select("tracking_id", "interval", *hit_columns),
        )
        .groupBy("tracking_id", "interval")
        .agg(
            *alias_columns(
                message=F.min("message"),
                last_hit=F.max("last_hit"),
                next_hit=F.min("next_hit"),
            )
        )
    )


def _to_alerts(changed: DataFrame) -> DataFrame:
    """Build alerts from changed intervals, with tombstones for on-time opens. Duplicate IDs use the earliest message."""
    opened_on_time = (F.col("last_hit") >= F.col("message.sent_at")) | (
        F.col("next_hit") <= F.col("message.deadline")
    )
    open_status = F.when(
        F.isnotnull("interval"), record(message="message", is_seen=opened_on_time)
    )
    return (
        changed.filter(F.isnotnull("message"))
        .groupBy("tracking_id")
        .agg(*alias_columns(first=F.min("message"), verdict=F.min(open_status)))
        .filter(F.col("verdict.message.sent_at") == F.col("first.sent_at"))
        .select(
            "tracking_id", "first.*", F.col("verdict.is_seen").alias(TOMBSTONE_COLUMN)
        )
    )


def start_unopened_alerts_query(
    spark: SparkSession, feed: FileFeed, state_dir: str, desk: Desk = DEFAULT_DESK
) -> StreamingQuery:
    """Start the alerts query. Messages and opens are matched in an aggregation because either may arrive first."""
    messages_df = (
        feed.read(spark, TRACKING)
        .dropna(subset="sent_at")
        .withColumn("deadline", add_hours("sent_at", desk.suspension_starts_hours))
        .filter(
            ~F.col("opened_at")
            .between(F.col("sent_at"), F.col("deadline"))
            .eqNullSafe(True)
        )
    )
    changes_df = _aggregate_messages_and_hits(
        messages_df,
        extract_open_hits(feed.read(spark, REQUESTS)),
        timedelta(hours=desk.suspension_starts_hours),
    )
    with state_off_heap(spark):
        return feed.start(
            create_upsert_writer(
                changes_df, get_alert_table(spark, state_dir), _to_alerts
            ),
            state_dir,
            "unopened",
        )


def stream_unopened_notices(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    output_dir: str | None = None,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Return the messages not opened before a suspension could start, so that staff can call the seller instead.

    A late-arriving open that occurred by the deadline retracts its alert.
    """
    folder = resolve_output_folder(spark, output_dir)
    source = FileFeed(data_dir, ledger_dir=ledger_dir)
    drain_feed(
        spark,
        source,
        [TRACKING, REQUESTS],
        lambda feed: start_unopened_alerts_query(spark, feed, folder, desk),
    )
    return (
        get_alert_table(spark, folder)
        .read()
        .filter(F.col("deadline") <= timestamp_literal(run_at))
    )
