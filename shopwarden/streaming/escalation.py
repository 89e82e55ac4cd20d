"""Streaming jobs that score sellers from incoming snapshots and dispatch notices for incoming report rows."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopwarden.functions import alias_columns
from shopwarden.functions.ladder import any_breach
from shopwarden.operators.snapshots import (
    get_count_columns,
    flag_breaches,
    filter_scored_markets,
    get_weekly_history,
)
from shopwarden.operators.streaks import with_streaks
from shopwarden.plans.dispatch.dispatcher import Dispatcher
from shopwarden.plans.dispatch.runs import create_dispatcher
from shopwarden.policy import DEFAULT_DESK, DEFAULT_POLICY, DEFAULT_RUN_AT, Desk, Policy
from shopwarden.session import resolve_output_folder
from shopwarden.sources.keyed import KeyedTable
from shopwarden.sources.schemas import (
    DATE,
    HISTORY,
    LONG,
    SHEET,
    STRING,
    Table,
    build_schema,
)
from shopwarden.sources.sinks import write_batch
from shopwarden.streaming.feeds import FileFeed, checkpoint_folder, drain_feed
from shopwarden.streaming.state import (
    StateRows,
    preaggregate_within_partitions,
    update_state_by_key,
    resolve_shard_count,
    create_upsert_writer,
)


def get_seller_status_table(
    spark: SparkSession, state_dir: str, policy: Policy = DEFAULT_POLICY
) -> KeyedTable:
    """Return the table of each seller's streaks and due notice as of its latest observed Monday."""
    schema = build_schema(
        **dict.fromkeys(policy.seller_key, STRING),
        last_monday=DATE,
        **dict.fromkeys(policy.streaks, LONG),
        final_action=STRING,
    )
    return KeyedTable(
        spark, state_dir, Table("seller_standing", schema), policy.seller_key
    )


def _sum_by_week(weeks: StateRows) -> StateRows:
    sums: dict[int, list[int]] = {}
    for week in weeks:
        monday = week[0]
        sums[monday] = (
            [monday, *map(add, sums[monday][1:], week[1:])] if monday in sums else week
        )
    return sorted(sums.values())


def _select_relevant_weeks(changes_df: DataFrame, policy: Policy) -> DataFrame:
    """Select the weeks needed to rescore each changed seller. A latest week with no breach resets every streak."""
    latest_week_only = F.array(F.struct("monday", *get_count_columns(policy)))
    weeks = F.when(any_breach(policy), F.col("after")).otherwise(latest_week_only)
    last_monday = F.date_from_unix_date(F.col("monday").cast("int"))
    return flag_breaches(changes_df, policy).select(
        *policy.seller_key, *alias_columns(last_monday=last_monday, weeks=weeks)
    )


def start_streaks_query(
    spark: SparkSession, feed: FileFeed, state_dir: str, policy: Policy = DEFAULT_POLICY
) -> StreamingQuery:
    """Start the streaks query. State holds Monday totals per seller, so a late row updates its week and later streaks.

    Only the sellers present in a batch are rescored, using the same operators as the weekly report.
    """
    seller_key = policy.seller_key
    source_columns = [
        *[metric.source for metric in policy.metrics],
        "nb_orderline_delivered_30d",
    ]
    counts = {
        name: F.coalesce(source, F.lit(0))
        for name, source in zip(get_count_columns(policy), source_columns, strict=True)
    }
    weekly_df = filter_scored_markets(
        get_weekly_history(feed.read(spark, HISTORY), policy.start_date), policy
    )
    counts_df = weekly_df.select(
        *seller_key,
        *alias_columns(monday=F.unix_date("date_kpi").cast("long"), **counts),
    )
    partial_sums_df = preaggregate_within_partitions(
        counts_df, [*seller_key, "monday"], **dict.fromkeys(counts, "sum")
    )

    def compute_seller_status(batch_df: DataFrame) -> DataFrame:
        weeks_df = batch_df.select(*seller_key, "last_monday", F.inline("weeks"))
        flagged_df = flag_breaches(
            weeks_df.withColumn(
                "date_kpi", F.date_from_unix_date(F.col("monday").cast("int"))
            ),
            policy,
        )
        return with_streaks(flagged_df, policy).filter(
            F.col("date_kpi") == F.col("last_monday")
        )

    num_shards = resolve_shard_count(
        spark, feed, HISTORY, checkpoint_folder(state_dir, "streaks")
    )
    changes_df = _select_relevant_weeks(
        update_state_by_key(partial_sums_df, seller_key, _sum_by_week, num_shards),
        policy,
    )
    return feed.start(
        create_upsert_writer(
            changes_df,
            get_seller_status_table(spark, state_dir, policy),
            compute_seller_status,
        ),
        state_dir,
        "streaks",
    )


def stream_streak_state(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Process available snapshot rows, including late ones, and return each seller's streaks and due notice.

    Reads the raw history, where a correction is an appended row. A loaded history replaces rows and is rejected.
    """
    folder = resolve_output_folder(spark, output_dir)
    drain_feed(
        spark,
        FileFeed(data_dir),
        [HISTORY],
        lambda feed: start_streaks_query(spark, feed, folder, policy),
    )
    return get_seller_status_table(spark, folder, policy).read()


def follow_sheet(
    spark: SparkSession,
    feed: FileFeed,
    dispatcher: Dispatcher,
    clock: Callable[[], datetime],
) -> StreamingQuery:
    """Start a query that dispatches each batch of sheet rows, timestamped by `clock`, and records its counters."""
    folder = dispatcher.ledgers.folder

    def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
        dispatcher.dispatch(batch_df, clock())
        write_batch(dispatcher.counters(batch_df), folder, "batch_counters", batch_id)

    return feed.start(
        feed.read(spark, SHEET).writeStream.foreachBatch(dispatch_batch),
        folder,
        "dispatch",
    )


def stream_notice_dispatch(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    desk: Desk = DEFAULT_DESK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Dispatch available sheet rows and return the outbox. Each message is dispatched once, even if its row repeats."""
    dispatcher = create_dispatcher(spark, data_dir, ledger_dir, desk, policy)
    ledgers = dispatcher.ledgers
    start_query = partial(
        follow_sheet, spark, dispatcher=dispatcher, clock=lambda: run_at
    )
    drain_feed(spark, FileFeed(data_dir), [SHEET], start_query)
    return ledgers.outbox().select(
        "date_text",
        "seller_id",
        "email_type",
        "email",
        "recipient_pos",
        "recipient",
        "tracking_id",
    )
