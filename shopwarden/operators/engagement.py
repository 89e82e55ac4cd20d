"""Email engagement metrics: open rates and view counts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwarden.functions import total
from shopwarden.functions.dates import WEEK, timestamp_literal, local_week
from shopwarden.functions.ladder import is_email_type
from shopwarden.functions.numbers import format_percent, format_two_decimals
from shopwarden.functions.text import is_yes
from shopwarden.policy import NOTICE_TYPES, Desk


def effective_view_count() -> Column:
    """Return the view count for opened messages and 0 otherwise, since a count on any other row is stale."""
    return F.coalesce(F.when(is_yes("opened"), F.col("view_count")), F.lit(0))


def _sum_views(condition: Column) -> Column:
    return total(F.when(condition, effective_view_count()))


def _open_rate_aggregates(
    condition: Column, sent_alias: str, opened_alias: str, rate_alias: str
) -> list[Column]:
    sent = F.count_if(condition)
    opened = F.count_if(condition & is_yes("opened"))
    rate = F.when(sent > 0, format_percent(F.try_divide(opened, sent))).otherwise("0%")
    return [sent.alias(sent_alias), opened.alias(opened_alias), rate.alias(rate_alias)]


def compute_engagement_statistics(tracking: DataFrame, now: datetime) -> DataFrame:
    """Aggregate sent count, opened count and open rate overall, per notice type and for the last seven days.

    The result is a single row, computed in one pass, that also includes total and average views.
    """
    all_rows = F.lit(True)
    average_views = F.try_divide(_sum_views(all_rows), F.count_if(is_yes("opened")))
    aggregates = [
        *_open_rate_aggregates(all_rows, "total_emails", "opened_emails", "open_rate"),
        _sum_views(all_rows).alias("total_views"),
        F.coalesce(format_two_decimals(average_views), F.lit("0")).alias(
            "average_views"
        ),
    ]
    for notice in NOTICE_TYPES:
        matches_type = F.col("email_type") == notice.email_type
        aggregates += _open_rate_aggregates(
            matches_type,
            notice.counter,
            f"{notice.counter}_opened",
            f"{notice.stem}_open_rate",
        )
    is_recent = F.col("sent_at") > timestamp_literal(now - WEEK)
    return tracking.agg(
        *aggregates,
        *_open_rate_aggregates(
            is_recent, "last_week_emails", "last_week_opened", "last_week_open_rate"
        ),
    )


def compute_engagement_by_type(
    tracking: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Compute `sent`, `opened`, `views` and `open_rate` for all three notice types, including any never sent."""

    def build_metrics_struct(email_type: str) -> Column:
        matches_type = F.col("email_type") == email_type
        return F.struct(
            F.lit(email_type).alias("email_type"),
            F.count_if(matches_type).alias("sent"),
            F.count_if(matches_type & is_yes("opened")).alias("opened"),
            _sum_views(matches_type).alias("views"),
        )

    return (
        tracking.groupBy(*also_by)
        .agg(
            F.array(
                *[build_metrics_struct(notice.email_type) for notice in NOTICE_TYPES]
            ).alias("by_type")
        )
        .select(*also_by, F.inline("by_type"))
        .withColumn("open_rate", F.try_divide("opened", "sent"))
    )


def with_send_week(tracking: DataFrame, desk: Desk) -> DataFrame:
    """Keep messages with a known type and send time, and add `send_week`, that week's Monday in the desk's time zone."""
    valid_messages = tracking.filter(
        is_email_type("email_type") & F.col("sent_at").isNotNull()
    )
    return valid_messages.withColumn("send_week", local_week("sent_at", desk.time_zone))
