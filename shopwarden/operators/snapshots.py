"""Aggregate raw KPI snapshot rows into rates and breach flags per seller and date.

A snapshot's counts already cover the preceding 30 days, so rows are never summed across dates.
Every step after `aggregate_snapshots` sees one row per seller and date, regardless of how many raw
rows a seller has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwarden.functions import ColumnLike, record, total
from shopwarden.functions.dates import is_monday, week_monday
from shopwarden.functions.ids import shown_id
from shopwarden.functions.ladder import is_breach
from shopwarden.functions.numbers import issue_rate
from shopwarden.functions.text import or_empty, trim_whitespace
from shopwarden.policy import Metric, Policy
from shopwarden.sources.schemas import ORDER_LINES
from shopwarden.sources.tables import check_schema

SNAPSHOT_DAYS = 30


def is_scored_market(policy: Policy) -> Column:
    """Match the policy's market exactly, or any non-null market if the policy does not set one."""
    return (
        F.col("market").isNotNull()
        if policy.market is None
        else F.col("market") == policy.market
    )


def filter_scored_markets(rows: DataFrame, policy: Policy) -> DataFrame:
    """Keep rows in the scored markets that have a non-null seller ID, and trim the IDs."""
    condition = is_scored_market(policy) & F.col("seller_id").isNotNull()
    # A non-nullable ID stops downstream joins from pushing null checks below the shuffles, allowing exchange reuse.
    return rows.filter(condition).withColumn(
        "seller_id", or_empty(trim_whitespace("seller_id"))
    )


def get_snapshot(history: DataFrame, monday: date) -> DataFrame:
    """Return the rows for exactly one date, with no fallback to an older snapshot if it is missing."""
    return history.filter(F.col("date_kpi") == monday)


def get_weekly_history(
    history: DataFrame, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Return the Monday rows from `start_date` through the optional `end_date`.

    The Monday `end_date` is always included, so a run before tracking starts scores only that Monday.
    """
    kpi_date = F.col("date_kpi")
    in_range = (
        kpi_date >= start_date
        if end_date is None
        else kpi_date.between(min(start_date, end_date), end_date)
    )
    return history.filter(in_range & is_monday(kpi_date))


def aggregate_snapshots(
    rows: DataFrame, policy: Policy, also_by: Sequence[str] = ()
) -> DataFrame:
    """Sum issue and delivery counts per seller and date. Nulls count as 0 and rows are not deduplicated."""
    return rows.groupBy(*policy.seller_key, "date_kpi", *also_by).agg(
        *[total(metric.source).alias(metric.name) for metric in policy.metrics],
        total("nb_orderline_delivered_30d").alias("delivered"),
    )


def get_count_columns(policy: Policy) -> list[str]:
    """Return the names of the count columns produced by `aggregate_snapshots`."""
    return [*[metric.name for metric in policy.metrics], "delivered"]


def with_rates(counts: DataFrame, policy: Policy) -> DataFrame:
    """Add each metric's rate, which is null when nothing was delivered."""
    return counts.withColumns(
        {metric.rate: issue_rate(metric.name, "delivered") for metric in policy.metrics}
    )


def fill_null_rates(rates: DataFrame, policy: Policy) -> DataFrame:
    return rates.withColumns(
        {metric.rate: F.coalesce(metric.rate, F.lit(0.0)) for metric in policy.metrics}
    )


def flag_breaches(counts: DataFrame, policy: Policy) -> DataFrame:
    """Add each metric's rate and breach flag."""
    return with_rates(counts, policy).withColumns(
        {
            m.breach: is_breach(m.name, m.rate, policy.min_issues, m.limit)
            for m in policy.metrics
        }
    )


def compute_weekly_sums(
    history: DataFrame,
    policy: Policy,
    end_date: date | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Sum counts per seller and Monday, first repartitioning by that key into `tasks` partitions if given."""
    weekly_df = filter_scored_markets(
        get_weekly_history(history, policy.start_date, end_date), policy
    )
    return aggregate_snapshots(
        (
            weekly_df.repartition(tasks, *policy.seller_key, "date_kpi")
            if tasks
            else weekly_df
        ),
        policy,
    )


def compute_weekly_flags(
    history: DataFrame, policy: Policy, end_date: date | None = None
) -> DataFrame:
    """Compute the weekly series of counts, rates and breach flags per seller and observed Monday."""
    return flag_breaches(compute_weekly_sums(history, policy, end_date), policy)


def compute_flags_for_date(
    history: DataFrame, monday: date, policy: Policy
) -> DataFrame:
    """Compute counts, rates and breach flags per seller, reading only the given date."""
    return flag_breaches(
        aggregate_snapshots(
            filter_scored_markets(get_snapshot(history, monday), policy), policy
        ),
        policy,
    )


def compute_flags_by_display_id(history: DataFrame, policy: Policy) -> DataFrame:
    """Compute each Monday's metrics by the display ID used in the ledgers, summing sellers that share an ID."""
    policy.require_one_market()
    weekly_df = filter_scored_markets(
        history.filter(is_monday("date_kpi")), policy
    ).withColumn("seller_id", shown_id("seller_id"))
    return fill_null_rates(
        flag_breaches(aggregate_snapshots(weekly_df, policy), policy), policy
    )


def unpivot_metrics(
    rows: DataFrame,
    policy: Policy,
    keep: Sequence[ColumnLike],
    **selectors: Callable[[Metric], ColumnLike],
) -> DataFrame:
    """Unpivot to one row per input row and `metric`; each keyword becomes a column with that metric's value."""
    metric_structs = [
        record(
            metric=F.lit(metric.name),
            **{name: selector(metric) for name, selector in selectors.items()},
        )
        for metric in policy.metrics
    ]
    return rows.select(*keep, F.inline(F.array(*metric_structs)))


def build_snapshots_from_order_lines(order_lines: DataFrame) -> DataFrame:
    """Build Monday KPI snapshots, counting each order line on every Monday 1 to 30 days after its delivery.

    `order_lines` must match `ORDER_LINES`; lines without a seller or a date are dropped. Lines that count on
    the same Mondays are pre-aggregated, so only the aggregates are exploded to four or five Mondays.
    """
    seller_key = ["market", "seller_id"]
    first_monday = F.next_day("delivered_on", "Mon")
    last_monday = week_monday(F.date_add("delivered_on", SNAPSHOT_DAYS))
    count_columns = {
        "nb_defective_issue": "defective_issues",
        "nb_appearance_issue": "appearance_issues",
        "nb_orderline_delivered_30d": "units",
    }
    snapshot_days = F.sequence(
        F.unix_date("first_monday"), F.unix_date("last_monday"), F.lit(7)
    )
    return (
        check_schema(order_lines, ORDER_LINES)
        .dropna(subset=["seller_id", "delivered_on"])
        .groupBy(
            *seller_key,
            first_monday.alias("first_monday"),
            last_monday.alias("last_monday"),
        )
        .agg(*[F.sum(source).alias(name) for name, source in count_columns.items()])
        .repartition(*seller_key)
        .withColumn("day", F.explode(snapshot_days))
        .groupBy(F.date_from_unix_date("day").alias("date_kpi"), *seller_key)
        .agg(*[total(name).alias(name) for name in count_columns])
    )
