"""Build the weekly escalation report and define its priority order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwarden.functions.dates import period_label, report_monday, week_label
from shopwarden.functions.ids import shown_id
from shopwarden.functions.ladder import escalation_action, severity_rank, severity_label
from shopwarden.functions.numbers import format_rate
from shopwarden.functions.text import or_empty
from shopwarden.operators.directory import join_contacts, enrich_sellers
from shopwarden.operators.streaks import filter_active_sellers, compute_seller_status
from shopwarden.policy import DEFAULT_POLICY, Metric, Policy
from shopwarden.sources.schemas import REPORT, REPORT_METRICS


def quality_report(
    history: DataFrame,
    sellers: DataFrame,
    contacts: DataFrame,
    run_date: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the 20-column report, with one row per seller under escalation and matching contact row.

    The history is scanned once for both metrics, and sellers not under escalation are filtered out before the joins.
    """
    policy.require_one_market()
    active_sellers = filter_active_sellers(
        compute_seller_status(history, report_monday(run_date), policy), policy
    )
    enriched = with_period_labels(
        join_contacts(enrich_sellers(active_sellers, sellers, policy), contacts),
        "date_kpi",
        policy,
    )
    report_columns = {
        "seller_id": shown_id("seller_id"),
        "final_email_action": F.col("final_action"),
    }
    for metric in policy.metrics:
        report_columns |= _metric_report_columns(metric, policy)
    return enriched.withColumns(report_columns).select(REPORT.columns)


def _metric_report_columns(metric: Metric, policy: Policy) -> dict[str, Column]:
    metric_cols = REPORT_METRICS[metric.name]
    return {
        metric_cols.rate: F.col(metric.rate),
        metric_cols.issues: F.col(metric.name),
        metric_cols.weeks: F.col(metric.streak),
        metric_cols.label: severity_label(metric),
        metric_cols.action: escalation_action([metric.streak], policy),
    }


def with_period_labels(df: DataFrame, monday_col: str, policy: Policy) -> DataFrame:
    """Add the `time_period` and `week_number` labels for the Monday in `monday_col`."""
    return df.withColumns(
        {
            "time_period": period_label(monday_col),
            "week_number": week_label(monday_col, policy.start_date),
        }
    )


def metrics_breaching(streak_cols: Sequence[str]) -> Column:
    return sum((F.col(streak_col) > 0).cast("int") for streak_col in streak_cols)


def urgency_sort_keys(
    action_col: str, streak_cols: Sequence[str], rate_cols: Sequence[str]
) -> list[Column]:
    """Return descending sort keys: action severity, number of metrics in breach, longest streak, then rates."""
    keys = [
        severity_rank(action_col),
        metrics_breaching(streak_cols),
        F.greatest(*streak_cols),
        *map(F.col, rate_cols),
    ]
    return [key.desc() for key in keys]


def report_sort_keys() -> list[Column]:
    """Return `urgency_sort_keys` for report rows, with the remaining columns as deterministic tie-breakers.

    The last key only salts identical rows, so that a large number of duplicates can be sorted by several tasks.
    """
    metric_cols = REPORT_METRICS.values()
    keys = urgency_sort_keys(
        "final_email_action",
        [cols.weeks for cols in metric_cols],
        [cols.rate for cols in metric_cols],
    )
    return [
        *keys,
        F.col("seller_id"),
        F.col("email"),
        F.xxhash64(*REPORT.columns),
        F.spark_partition_id(),
    ]


def format_report_cells() -> list[Column]:
    """Format the report columns as strings that a dispatch parses back to the same values."""
    formatted = {name: F.col(name).cast("string") for name in REPORT.columns}
    formatted |= {
        metric_cols.rate: format_rate(metric_cols.rate)
        for metric_cols in REPORT_METRICS.values()
    }
    return [or_empty(text).alias(name) for name, text in formatted.items()]
