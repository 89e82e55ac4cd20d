"""Column expressions for the escalation policy: breaches, severity labels and the notice a streak triggers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopwarden.functions import ColumnLike, column, first_match
from shopwarden.policy import (
    ALERTING,
    CRITICAL,
    EMAIL_TYPES,
    HISTORICAL,
    NO_ACTION,
    NOTICE_TYPES,
    Metric,
    Policy,
)


def is_breach(
    issues: ColumnLike, rate: ColumnLike, min_issues: int, threshold: float
) -> Column:
    """Check for at least `min_issues` issues at a rate strictly above `threshold`. A null rate is not a breach."""
    return F.coalesce(
        (column(issues) >= min_issues) & (column(rate) > threshold), F.lit(False)
    )


def any_breach(policy: Policy) -> Column:
    return reduce(or_, [F.col(metric.breach) for metric in policy.metrics])


def escalation_action(
    streaks: Sequence[ColumnLike], policy: Policy, otherwise: str | None = NO_ACTION
) -> Column:
    """Return the most severe notice triggered by any streak. A streak between escalation steps triggers none."""
    cases = [
        (reduce(or_, [column(streak) == week for streak in streaks]), notice.email_type)
        for week, notice in policy.ladder.items()
    ]
    return first_match(cases, otherwise)


def notice_due(streaks: Sequence[ColumnLike], policy: Policy) -> Column:
    """A seller's action for the week. Once any streak is past suspension, nothing more is sent."""
    return F.when(F.greatest(*streaks) > policy.suspension_week, NO_ACTION).otherwise(
        escalation_action(streaks, policy)
    )


def is_in_escalation(longest_streak: ColumnLike, policy: Policy) -> Column:
    """Whether a seller is on the ladder: in breach, and not yet past suspension."""
    return column(longest_streak).between(1, policy.suspension_week)


def severity_label(metric: Metric) -> Column:
    return first_match(
        [
            (F.col(metric.breach) & (F.col(metric.rate) > metric.critical), CRITICAL),
            (F.col(metric.breach), ALERTING),
            (F.col(metric.ever), HISTORICAL),
        ],
        otherwise="",
    )


def severity_rank(action: ColumnLike) -> Column:
    """1 for a first warning up to 3 for a suspension; 0 for anything else."""
    return first_match(
        [
            (column(action) == name, rank)
            for rank, name in enumerate(EMAIL_TYPES, start=1)
        ],
        0,
    )


def is_email_type(action: ColumnLike) -> Column:
    return column(action).isin(*EMAIL_TYPES)


def notice_count_aggregates(action: ColumnLike) -> list[Column]:
    """Aggregates that count first warnings, last warnings and suspensions."""
    return [
        F.count_if(column(action) == notice.email_type).alias(notice.counter)
        for notice in NOTICE_TYPES
    ]
