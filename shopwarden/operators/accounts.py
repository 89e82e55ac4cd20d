"""Render a seller's history as a plain text or HTML report.

Entries are numbered and rendered row by row, then grouped into pages of bounded size, so no single task
has to sort or render the full history of a seller that dominates the ledgers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwarden.functions import ColumnLike, column, alias_columns
from shopwarden.functions.text import (
    concat_text,
    escape_html,
    render_template,
    is_yes,
    null_if_empty,
)
from shopwarden.operators.history import get_numbered_messages, get_numbered_notices
from shopwarden.operators.joins import skew_join
from shopwarden.operators.triage import row_class
from shopwarden.policy import Desk
from shopwarden.session import run_in_parallel, materialize
from shopwarden.sources.tables import union_all

# Maximum entries per page, applied separately to messages and notices.
ENTRIES_PER_PAGE = 2000

_FREE_TEXT_COLUMNS = (
    "seller_id",
    "seller_name",
    "email",
    "email_type",
    "defective_label",
    "appearance_label",
    "resolution_status",
    "notes",
)


@dataclass(frozen=True)
class HistoryTemplates:
    """Templates for a history report, and the function that escapes free-text ledger values inserted into them."""

    escape: Callable[[ColumnLike], Column]
    account: str
    not_found: str
    messages: str
    notices: str
    message: str
    notice: str
    notes: str

    def say(self, template: str, **values: Column) -> Column:
        escaped = {
            name: self.escape(name)
            for name in _FREE_TEXT_COLUMNS
            if f"{{{name}}}" in template
        }
        return render_template(template, **escaped, **values)


PLAIN_TEXT = HistoryTemplates(
    escape=column,
    account="History of seller {seller_id}{continued}{message_part}{notice_part}",
    not_found="No messages or notices found for seller {seller_id}.",
    messages="\n\nMessages, newest first:\n{message_lines}",
    notices="\n\nNotices, newest first:\n{notice_lines}",
    message="{message_no}. {email_type}, sent {sent} to {email}\n   {state}, views: {views}",
    notice=(
        "{notice_no}. {notice_type}, sent {sent} to {seller_name} at {email}\n"
        "   Defective: {defective_pct} [{defective_label}], weeks in a row: {consecutive_defective_weeks}\n"
        "   Appearance: {appearance_pct} [{appearance_label}], weeks in a row: {consecutive_appearance_weeks}\n"
        "   {state}, status: {resolution_status}{remarks}"
    ),
    notes="\n   Notes: {notes}",
)

_HTML_HEAD = (
    '<!DOCTYPE html><html><head><meta charset="utf-8"><title>Seller {seller_id}</title><style>'
    ".opened,.resolved{{color:green}}.in_progress{{color:orange}}.unopened,.no_response{{color:red}}"
    "</style></head><body>"
)

HTML = HistoryTemplates(
    escape=escape_html,
    account=(
        _HTML_HEAD
        + "<h1>History of seller {seller_id}{continued}</h1><p>{seller_name}</p>"
        "{message_part}{notice_part}</body></html>"
    ),
    not_found=_HTML_HEAD
    + "<p>No messages or notices found for seller {seller_id}.</p></body></html>",
    messages="\n<h2>Messages</h2><ol>\n{message_lines}\n</ol>",
    notices="\n<h2>Notices</h2><ol>\n{notice_lines}\n</ol>",
    message=(
        '<li value="{message_no}"><b>{email_type}</b>, sent {sent} to {email}<br>'
        '<span class="{style}">{state}, views: {views}</span></li>'
    ),
    notice=(
        '<li value="{notice_no}"><b>{notice_type}</b>, sent {sent} to {seller_name} at {email}<br>'
        "Defective: {defective_pct} [{defective_label}], weeks in a row: {consecutive_defective_weeks}<br>"
        "Appearance: {appearance_pct} [{appearance_label}], weeks in a row: {consecutive_appearance_weeks}<br>"
        '<span class="{style}">{state}, status: {resolution_status}</span>{remarks}</li>'
    ),
    notes="<br>Notes: {notes}",
)


def _format_event_time(timestamp_col: str, text_col: str) -> Column:
    return F.when(F.isnull(timestamp_col), "at an unknown time").otherwise(
        F.col(text_col)
    )


def _format_event_status(
    occurred: Column,
    true_label: str,
    false_label: str,
    timestamp_col: str,
    text_col: str,
) -> Column:
    """Format an event's status and time. Ledgers are edited manually, so a time is shown even if the flag is unset."""
    conflict_note = F.when(
        F.isnotnull(timestamp_col), concat_text(" (but dated ", F.col(text_col), ")")
    )
    return F.when(
        occurred,
        concat_text(true_label, " ", _format_event_time(timestamp_col, text_col)),
    ).otherwise(concat_text(false_label, conflict_note))


def _render_message_lines(
    messages: DataFrame, templates: HistoryTemplates
) -> DataFrame:
    line = templates.say(
        templates.message,
        sent=_format_event_time("sent_at", "sent_text"),
        state=_format_event_status(
            F.col("opened"), "Opened", "Not opened", "opened_at", "opened_text"
        ),
        style=F.when(F.col("opened"), "opened").otherwise("unopened"),
    )
    return messages.select(
        "seller_id", F.col("message_no").alias("number"), line.alias("message_lines")
    )


def _render_notice_lines(notices: DataFrame, templates: HistoryTemplates) -> DataFrame:
    line = templates.say(
        templates.notice,
        sent=_format_event_time("sent_at", "sent_text"),
        state=_format_event_status(
            is_yes("response_received"),
            "Response received",
            "No response",
            "responded_at",
            "response_text",
        ),
        remarks=F.when(F.col("has_notes"), templates.say(templates.notes)),
        style=row_class(),
    )
    latest_seller_name = F.when(F.col("notice_no") == 1, F.col("seller_name")).alias(
        "seller_name"
    )
    return notices.select(
        "seller_id",
        F.col("notice_no").alias("number"),
        latest_seller_name,
        line.alias("notice_lines"),
    )


def _ordered_line_aggregates(order_col: str) -> list[Column]:
    """Build aggregates that separately concatenate a group's message and notice lines, ordered by `order_col`."""
    return [
        null_if_empty(
            F.array_join(
                F.sort_array(F.collect_list(F.struct(order_col, lines_col)))[lines_col],
                "\n",
            )
        ).alias(lines_col)
        for lines_col in ("message_lines", "notice_lines")
    ]


def paginate_entries(
    seller_ids: DataFrame,
    tracking: DataFrame,
    logs: DataFrame,
    templates: HistoryTemplates,
    desk: Desk,
    entries_per_page: int,
) -> DataFrame:
    """Return one row per seller and `page_no`, with the rendered entries and the message and notice counts.

    The latest seller name is set on the first page only. A seller with no history gets one empty page.
    """
    messages, notices = run_in_parallel(
        seller_ids.sparkSession,
        lambda: _render_message_lines(
            get_numbered_messages(tracking, seller_ids, desk), templates
        ),
        lambda: _render_notice_lines(
            get_numbered_notices(logs, seller_ids, desk), templates
        ),
    )
    return (
        union_all(seller_ids.withColumn("number", F.lit(1)), messages, notices)
        .groupBy(
            "seller_id", F.ceil(F.col("number") / entries_per_page).alias("page_no")
        )
        .agg(
            F.count("message_lines").alias("messages"),
            F.count("notice_lines").alias("notices"),
            F.max("seller_name").alias("seller_name"),
            *_ordered_line_aggregates("number"),
        )
    )


def with_page_count(pages: DataFrame) -> DataFrame:
    """Add the latest seller name and total `pages` to every page, so none is mistaken for the full history."""
    pages = materialize(pages)
    seller_summary = pages.groupBy("seller_id").agg(
        *alias_columns(seller_name=F.max("seller_name"), pages=F.max("page_no"))
    )
    return skew_join(pages.drop("seller_name"), seller_summary, ["seller_id"], "inner")


def merge_pages(pages: DataFrame) -> DataFrame:
    """Concatenate each seller's pages into one. A single value is limited to 2 GB, or several million entries."""
    merged = pages.groupBy("seller_id").agg(
        F.sum("messages").alias("messages"),
        F.sum("notices").alias("notices"),
        F.max("seller_name").alias("seller_name"),
        *_ordered_line_aggregates("page_no"),
    )
    return merged.withColumns({"page_no": F.lit(1), "pages": F.lit(1)})


def render_pages(
    pages: DataFrame, templates: HistoryTemplates, output_col: str
) -> DataFrame:
    """Render each page as a complete document in `output_col`, with messages first and then notices."""
    has_entries = F.col("messages") + F.col("notices") > 0
    report = templates.say(
        templates.account,
        continued=F.when(
            F.col("pages") > 1, render_template(", page {page_no} of {pages}")
        ),
        message_part=F.when(F.col("messages") > 0, render_template(templates.messages)),
        notice_part=F.when(F.col("notices") > 0, render_template(templates.notices)),
    )
    text = F.when(has_entries, report).otherwise(
        F.regexp_replace(templates.say(templates.not_found), r"\R", " ")
    )
    return pages.select(
        "seller_id",
        "page_no",
        "pages",
        has_entries.alias("found"),
        "messages",
        "notices",
        "seller_name",
        text.alias(output_col),
    )
