"""Streaming jobs that depend only on web requests: routing, hourly traffic and view sessions."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopwarden.functions import record
from shopwarden.operators.requests import (
    INVALID,
    LOOKUP,
    OPEN,
    UNRECOGNISED,
    UPDATE,
    classify_requests,
    extract_open_hits,
    request_kind,
)
from shopwarden.policy import DEFAULT_DESK, Desk
from shopwarden.session import resolve_output_folder
from shopwarden.sources.keyed import TOMBSTONE_COLUMN, KeyedTable
from shopwarden.sources.schemas import (
    TIMESTAMP,
    LONG,
    REQUESTS,
    STRING,
    Table,
    build_schema,
)
from shopwarden.sources.tables import read_internal_table
from shopwarden.streaming.feeds import FileFeed, drain_feed
from shopwarden.streaming.spans import aggregate_hit_spans, merge_spans
from shopwarden.streaming.state import update_state_by_key, create_upsert_writer

SESSION_GAP = timedelta(minutes=30)

TRAFFIC_COUNTERS = {
    "opens": OPEN,
    "updates": UPDATE,
    "invalid": INVALID,
    "lookups": LOOKUP,
    "unrecognised": UNRECOGNISED,
}

# Partial aggregation emits one row per hour from each task, so this is enough for any request volume.
TRAFFIC_STATE_PARTITIONS = 2

ROUTED_REQUESTS = Table(
    "routed_requests",
    build_schema(
        request_id=LONG,
        ts=TIMESTAMP,
        kind=STRING,
        tracking_id=STRING,
        seller_id=STRING,
        email_type=STRING,
        status=STRING,
        notes=STRING,
    ),
)


def get_traffic_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    schema = build_schema(
        hour_start=TIMESTAMP, requests=LONG, **dict.fromkeys(TRAFFIC_COUNTERS, LONG)
    )
    return KeyedTable(
        spark, state_dir, Table("request_traffic", schema), ["hour_start"]
    )


def get_session_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    schema = build_schema(
        tracking_id=STRING, first_hit=TIMESTAMP, last_hit=TIMESTAMP, hits=LONG
    )
    return KeyedTable(
        spark, state_dir, Table("view_sessions", schema), ["tracking_id", "first_hit"]
    )


def start_routing_query(
    spark: SparkSession, feed: FileFeed, state_dir: str, desk: Desk = DEFAULT_DESK
) -> StreamingQuery:
    """Start the routing query. Readers of the table's folder see only the files committed to the file sink's log."""
    routed_df = classify_requests(feed.read(spark, REQUESTS), desk)
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("kind")
        .option("path", ROUTED_REQUESTS.path(state_dir))
    )
    return feed.start(writer, state_dir, "routing")


def stream_request_routing(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Classify incoming requests, fill in defaults and write each exactly once, partitioned by `kind`."""
    folder = resolve_output_folder(spark, output_dir)
    drain_feed(
        spark,
        FileFeed(data_dir),
        [REQUESTS],
        lambda feed: start_routing_query(spark, feed, folder, desk),
    )
    return read_internal_table(spark, folder, ROUTED_REQUESTS).select(
        ROUTED_REQUESTS.columns
    )


def start_traffic_stream(
    spark: SparkSession, feed: FileFeed, state_dir: str
) -> StreamingQuery:
    """Start the hourly traffic query. Its state is one small row of counts per hour."""
    # This setting determines the number of state stores. Use a separate session so other jobs do not inherit it.
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", TRAFFIC_STATE_PARTITIONS)
    hourly_counts_df = (
        feed.read(isolated_session, REQUESTS)
        .withColumn("kind", request_kind())
        .groupBy(F.window("ts", "1 hour"))
        .agg(
            F.count("*").alias("requests"),
            *[
                F.count_if(F.col("kind") == kind).alias(name)
                for name, kind in TRAFFIC_COUNTERS.items()
            ],
        )
        .withColumn("hour_start", F.col("window.start"))
    )
    return feed.start(
        create_upsert_writer(hourly_counts_df, get_traffic_table(spark, state_dir)),
        state_dir,
        "traffic",
    )


def stream_request_traffic(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count requests per UTC hour and kind to monitor the endpoint after a dispatch. Late ones count by event time."""
    folder = resolve_output_folder(spark, output_dir)
    drain_feed(
        spark,
        FileFeed(data_dir),
        [REQUESTS],
        lambda feed: start_traffic_stream(spark, feed, folder),
    )
    return get_traffic_table(spark, folder).read()


def _session_changes() -> Column:
    """Build an array of upserts for new or extended sessions and tombstones for those merged into an earlier one."""

    def to_sessions(spans: Column, is_deleted: bool) -> Column:
        def to_session(span: Column) -> Column:
            timestamps = {
                f"{bound}_hit": F.timestamp_micros(span[bound])
                for bound in ("first", "last")
            }
            return record(
                **timestamps, hits=span["hits"], **{TOMBSTONE_COLUMN: F.lit(is_deleted)}
            )

        return F.transform(spans, to_session)

    superseded = F.filter(
        "gone", lambda span: ~F.array_contains("new.first", span["first"])
    )
    return F.concat(
        to_sessions(F.col("new"), is_deleted=False),
        to_sessions(superseded, is_deleted=True),
    )


def start_session_stream(
    spark: SparkSession, feed: FileFeed, state_dir: str, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Sessionise hits using per-message state. Spark's session windows would need a watermark and drop late hits."""
    spans_df = aggregate_hit_spans(extract_open_hits(feed.read(spark, REQUESTS)), gap)
    changes_df = (
        update_state_by_key(spans_df, ["tracking_id"], partial(merge_spans, gap=gap))
        .withColumns(
            {
                "new": F.array_except("after", "before"),
                "gone": F.array_except("before", "after"),
            }
        )
        .select("tracking_id", F.inline(_session_changes()))
    )
    return feed.start(
        create_upsert_writer(changes_df, get_session_table(spark, state_dir)),
        state_dir,
        "sessions",
    )


def stream_view_sessions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Group each message's hits into view sessions, since reloads and mail scanners inflate raw view counts.

    A late hit is added to its session or merges adjacent ones, and any superseded sessions are deleted.
    """
    folder = resolve_output_folder(spark, output_dir)
    drain_feed(
        spark,
        FileFeed(data_dir),
        [REQUESTS],
        lambda feed: start_session_stream(spark, feed, folder),
    )
    return get_session_table(spark, folder).read()
