"""Engagement metrics for notices: open rates, time to open and effect on seller quality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwarden.functions.dates import seconds_between
from shopwarden.functions.ladder import any_breach
from shopwarden.functions.numbers import QUANTILE_ACCURACY
from shopwarden.functions.text import render_template, is_yes, trim_whitespace
from shopwarden.operators.engagement import (
    effective_view_count,
    compute_engagement_by_type,
    compute_engagement_statistics,
    with_send_week,
)
from shopwarden.operators.opens import (
    find_frequent_tracking_ids,
    join_messages_with_open_counts,
    with_open_state,
)
from shopwarden.operators.requests import extract_open_hits
from shopwarden.operators.snapshots import compute_flags_by_display_id
from shopwarden.operators.summaries import ENGAGEMENT_SUMMARY_TEMPLATE
from shopwarden.policy import DEFAULT_DESK, DEFAULT_POLICY, DEFAULT_RUN_AT, Desk, Policy
from shopwarden.session import materialize, resolve_output_folder
from shopwarden.sources.schemas import HISTORY, REQUESTS, TRACKING
from shopwarden.sources.sinks import publish, publish_text
from shopwarden.sources.tables import (
    read_ledger,
    read_table,
    require_unmerged,
    union_all,
)


def email_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = DEFAULT_RUN_AT,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish open rates and views (overall, per notice type and last seven days) as one row and a text summary."""
    folder = resolve_output_folder(spark, output_dir)
    stats = publish(
        compute_engagement_statistics(read_ledger(spark, data_dir, TRACKING), run_at),
        folder,
        "email_statistics",
    )
    publish_text(
        stats,
        render_template(ENGAGEMENT_SUMMARY_TEMPLATE),
        folder,
        "email_statistics_summary",
    )
    return stats


def notice_type_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sent, opened and view counts and the numeric open rate, one row per notice type."""
    return compute_engagement_by_type(read_ledger(spark, data_dir, TRACKING))


def weekly_engagement_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger_dir: str | None = None,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Compute open rates and views by send week and notice type, including requests not yet merged into the ledger.

    The ledger is aggregated without a join; only the deltas from open hits need one.
    A merged ledger is rejected because it may already include the requests.
    """
    require_unmerged(spark, ledger_dir or data_dir)
    messages = with_send_week(
        read_ledger(spark, ledger_dir or data_dir, TRACKING), desk
    ).drop("email", "seller_id")
    baseline_columns = {
        "was_opened": is_yes("opened"),
        "had_views": effective_view_count(),
    }
    messages_with_hits = with_open_state(
        join_messages_with_open_counts(
            extract_open_hits(read_table(spark, data_dir, REQUESTS)), messages
        ).withColumns(baseline_columns)
    )
    group_key = ["send_week", "email_type"]
    deltas = messages_with_hits.groupBy(group_key).agg(
        F.count_if(is_yes("opened") & ~F.col("was_opened")).alias("opened"),
        F.sum(effective_view_count() - F.col("had_views")).alias("views"),
    )
    return (
        union_all(compute_engagement_by_type(messages, also_by=["send_week"]), deltas)
        .groupBy(group_key)
        .agg(*[F.sum(name).alias(name) for name in ("sent", "opened", "views")])
        .withColumn("open_rate", F.try_divide("opened", "sent"))
    )


def approx_time_to_open(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger_dir: str | None = None,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Estimate the median and 90th percentile of seconds to first open, by send week and notice type."""
    requests = read_table(spark, data_dir, REQUESTS)
    tracking = read_ledger(spark, ledger_dir or data_dir, TRACKING)
    messages = with_send_week(tracking, desk).select(
        "tracking_id", "send_week", "email_type", "sent_at", "opened_at"
    )
    ledger_opens = messages.filter(
        F.col("opened_at") >= F.col("sent_at")
    ).withColumnRenamed("opened_at", "first_hit")
    quantiles = F.percentile_approx("delay", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        union_all(
            ledger_opens,
            join_messages_with_open_counts(
                extract_open_hits(requests), messages.drop("opened_at")
            ),
        )
        .groupBy("tracking_id", "send_week", "email_type")
        .agg(F.min(seconds_between("sent_at", "first_hit")).alias("delay"))
        .groupBy("send_week", "email_type")
        .agg(
            F.count("*").alias("n_opened"),
            quantiles[0].alias("p50_seconds"),
            quantiles[1].alias("p90_seconds"),
        )
    )


def approx_hot_tracking_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger_dir: str | None = None,
    one_in: int = 200,
) -> DataFrame:
    """Find tracking IDs that account for at least `1 / one_in` of all hits and therefore skew view counts."""
    requests = read_table(spark, data_dir, REQUESTS)
    tracking = read_ledger(spark, ledger_dir or data_dir, TRACKING)
    hot_ids = materialize(
        find_frequent_tracking_ids(extract_open_hits(requests), one_in)
    )
    # Safe to broadcast: there are at most `one_in` hot IDs.
    known_ids = tracking.join(
        F.broadcast(hot_ids), "tracking_id", "left_semi"
    ).withColumn("is_known", F.lit(True))
    return hot_ids.join(known_ids, "tracking_id", "left").select(
        "tracking_id",
        F.col("hits").alias("approx_hits"),
        F.isnotnull("is_known").alias("is_known"),
        "seller_id",
    )


def warning_effectiveness(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger_dir: str | None = None,
    weeks_later: int = 4,
    policy: Policy = DEFAULT_POLICY,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Compare seller rates in a notice's send week and `weeks_later` weeks after, by notice type and open state.

    The ledger stores only display IDs, so snapshots of sellers that share a display ID are summed.
    """
    history = read_table(spark, data_dir, HISTORY)
    tracking = read_ledger(spark, ledger_dir or data_dir, TRACKING)
    weekly_flags = compute_flags_by_display_id(history, policy)
    metrics_struct = F.struct(*policy.rates, (~any_breach(policy)).alias("clean"))
    before = weekly_flags.select(
        "seller_id",
        F.col("date_kpi").alias("send_week"),
        metrics_struct.alias("before"),
    )
    after = weekly_flags.select(
        "seller_id",
        F.col("date_kpi").alias("later_week"),
        metrics_struct.alias("after"),
    )
    has_both_snapshots = F.col("before").isNotNull() & F.col("after").isNotNull()
    return (
        with_send_week(tracking.dropna(subset="seller_id"), desk)
        .groupBy(
            trim_whitespace("seller_id").alias("seller_id"), "email_type", "send_week"
        )
        .agg(F.bool_or(is_yes("opened")).alias("opened"))
        .withColumn("later_week", F.date_add("send_week", 7 * weeks_later))
        .join(before, ["seller_id", "send_week"], "left")
        .join(after, ["seller_id", "later_week"], "left")
        .groupBy("email_type", "opened")
        .agg(
            F.count("*").alias("notices"),
            F.count_if(has_both_snapshots).alias("followed"),
            F.count_if(has_both_snapshots & F.col("after.clean")).alias("recovered"),
            *[
                F.avg(
                    F.when(has_both_snapshots, F.col(f"{period}.{metric.rate}"))
                ).alias(f"{metric.name}_{period}")
                for metric in policy.metrics
                for period in ("before", "after")
            ],
        )
    )
