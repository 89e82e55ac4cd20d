"""Render notice subjects and bodies from the template table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwarden.functions import ColumnLike, column, first_match
from shopwarden.functions.dates import add_hours, format_notice_date
from shopwarden.functions.ladder import is_email_type
from shopwarden.functions.numbers import format_percent, format_rate
from shopwarden.functions.text import (
    concat_text,
    escape_html,
    or_empty,
    to_printf_pattern,
    encode_url_component,
)
from shopwarden.operators.sheet import cell
from shopwarden.policy import EMAIL_TYPES, FIRST_WARNING, Desk, Policy
from shopwarden.sources.schemas import OUTBOX, REPORT, REPORT_METRICS

ISSUE_VARIANTS = ("both", "defective", "appearance", "neither")
TEMPLATE_PARTS = ("subject", "text_body", "html_body")
PLACEHOLDER_PATTERN = r"\{([A-Za-z0-9_]+)}"


def issue_variant() -> Column:
    """Return the template variant, based on which of a message's two metrics have a label."""
    has_defective_label = F.col("defective_label") != ""
    has_appearance_label = F.col("appearance_label") != ""
    variants = [
        (has_defective_label & has_appearance_label, "both"),
        (has_defective_label, "defective"),
        (has_appearance_label, "appearance"),
    ]
    return first_match(variants, "neither")


def suspension_schedule(sent_at: ColumnLike, desk: Desk) -> dict[str, Column]:
    """Return the suspension start and appeal deadline, both as timestamps and as formatted dates."""
    suspension_at = add_hours(sent_at, desk.suspension_starts_hours)
    appeal_by = add_hours(sent_at, desk.appeal_hours)
    return {
        "suspension_at": suspension_at,
        "appeal_by": appeal_by,
        "suspension_date": or_empty(format_notice_date(suspension_at, desk.time_zone)),
        "appeal_deadline": or_empty(format_notice_date(appeal_by, desk.time_zone)),
    }


def build_message_context(desk: Desk, policy: Policy) -> dict[str, Column]:
    """Build the per-message placeholder values: HTML-escaped report cells and derived fields."""
    schedule = suspension_schedule("sent_at", desk)
    context = {name: escape_html(cell(name)) for name in REPORT.columns}
    context |= {name: schedule[name] for name in ("suspension_date", "appeal_deadline")}
    context["longest_streak"] = F.greatest(
        *[metric_cols.weeks for metric_cols in REPORT_METRICS.values()]
    )
    for metric in policy.metrics:
        label_col = f"{metric.name}_label"
        context |= {
            label_col: escape_html(label_col),
            f"{metric.name}_class": escape_html(F.lower(label_col)),
            f"{metric.name}_pct": format_percent(metric.rate),
            f"{metric.name}_weeks": F.col(REPORT_METRICS[metric.name].weeks),
            f"has_{metric.name}_issue": F.col(label_col) != "",
        }
    return context


def build_notice_context(desk: Desk, policy: Policy) -> dict[str, Column]:
    """Build all placeholder values available to HTML templates: the message context plus policy thresholds."""
    thresholds = {f"{metric.name}_limit": metric.limit for metric in policy.metrics}
    thresholds |= {
        f"{metric.name}_critical": metric.critical for metric in policy.metrics
    }
    return build_message_context(desk, policy) | {
        name: concat_text(format_rate(F.lit(r * 100)), "%")
        for name, r in thresholds.items()
    }


def _filter_known_templates(templates: DataFrame) -> DataFrame:
    return templates.filter(
        is_email_type("email_type") & F.col("issue_variant").isin(*ISSUE_VARIANTS)
    )


def count_missing_templates(templates: DataFrame) -> DataFrame:
    """Return a single row counting the (notice type, variant) pairs that have no HTML body of their own."""
    present_count = F.count_distinct("email_type", "issue_variant")
    missing_count = (len(EMAIL_TYPES) * len(ISSUE_VARIANTS) - present_count).alias(
        "missing_templates"
    )
    return (
        _filter_known_templates(templates)
        .filter(F.col("html_body").isNotNull())
        .agg(missing_count)
    )


def build_template_patterns(
    templates: DataFrame, html_placeholders: Iterable[str]
) -> DataFrame:
    """Build one row of `printf` patterns per notice type and variant (at most twelve rows).

    Missing parts fall back to the first warning's template. Duplicates resolve to the lowest `template_name`.
    """

    def select_part(email_type: str, part: str) -> Column:
        is_candidate = (F.col("email_type") == email_type) & F.col(part).isNotNull()
        return F.min_by(part, F.when(is_candidate, F.col("template_name")))

    def resolve_template(email_type: str) -> Column:
        parts = [
            F.coalesce(
                select_part(email_type, p), select_part(FIRST_WARNING.email_type, p)
            ).alias(p)
            for p in TEMPLATE_PARTS
        ]
        return F.struct(F.lit(email_type).alias("email_type"), *parts)

    placeholders = {
        "subject": ["seller_name"],
        "text_body": ["seller_name"],
        "html_body": html_placeholders,
    }
    return (
        _filter_known_templates(templates)
        .groupBy("issue_variant")
        .agg(F.array(*map(resolve_template, EMAIL_TYPES)).alias("by_type"))
        .select("issue_variant", F.inline("by_type"))
        .withColumns(
            {
                part: to_printf_pattern(part, names)
                for part, names in placeholders.items()
            }
        )
    )


def render_notices(
    messages: DataFrame, templates: DataFrame, desk: Desk, policy: Policy
) -> DataFrame:
    """Add `issue_variant`, `subject`, `text_body` and `html_body`. A part without any template is null."""
    context = build_notice_context(desk, policy)
    placeholder_name = F.explode(
        F.regexp_extract_all("html_body", F.lit(PLACEHOLDER_PATTERN))
    ).alias("name")
    used_placeholders = (
        templates.select(placeholder_name)
        .filter(F.col("name").isin(*context))
        .distinct()
        .collect()
    )
    context = {name: context[name] for (name,) in sorted(used_placeholders)}
    return (
        messages.withColumn("issue_variant", issue_variant())
        .join(
            F.broadcast(build_template_patterns(templates, context)),
            ["email_type", "issue_variant"],
            "left",
        )
        .withColumns(
            {
                "subject": F.printf("subject", "seller_name"),
                "text_body": F.printf("text_body", "seller_name"),
                "html_body": F.printf("html_body", *context.values()),
            }
        )
    )


def pixel_url(tracking_id: ColumnLike, desk: Desk) -> Column:
    """Return the tracking pixel URL that records an open of the message."""
    return concat_text(
        desk.endpoint(),
        "?id=",
        encode_url_component(column(tracking_id)),
        "&action=open",
    )


def outbox_rows(
    recipients: DataFrame, templates: DataFrame, desk: Desk, policy: Policy
) -> DataFrame:
    """Render one email per recipient, with the message's tracking pixel appended to the HTML body."""
    pixel_tag = concat_text(
        '<img src="',
        escape_html(pixel_url("tracking_id", desk)),
        '" width="1" height="1" alt="" style="display:none">',
    )
    sender_columns = {
        "sender_name": F.lit(desk.sender_name),
        "reply_to": F.lit(desk.reply_to),
    }
    rendered = render_notices(recipients, templates, desk, policy)
    return rendered.withColumns(
        {"html_body": F.concat("html_body", pixel_tag), **sender_columns}
    ).select(OUTBOX.columns)
