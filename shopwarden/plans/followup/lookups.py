"""Batch seller lookups for the given `seller_ids` or, by default, all requested or staff-entered IDs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwarden.functions.ids import normalize_text_id
from shopwarden.operators.accounts import (
    ENTRIES_PER_PAGE,
    HTML,
    PLAIN_TEXT,
    merge_pages,
    paginate_entries,
    with_page_count,
    render_pages,
)
from shopwarden.operators.history import (
    find_matching_notices,
    get_numbered_messages,
    get_numbered_notices,
    verify_sellers,
)
from shopwarden.operators.requests import get_requested_seller_ids
from shopwarden.policy import DEFAULT_DESK, Desk
from shopwarden.sources.schemas import MANUAL_UPDATES, REQUESTS, TRACKING
from shopwarden.sources.tables import (
    read_all_ledgers,
    read_ledger,
    read_logs,
    read_table,
)


def _distinct_seller_ids(df: DataFrame) -> DataFrame:
    return (
        df.select(normalize_text_id("seller_id").alias("seller_id")).dropna().distinct()
    )


def _seller_ids_to_df(spark: SparkSession, seller_ids: Sequence[str]) -> DataFrame:
    exploded_ids = F.explode(F.lit(list(seller_ids)).cast("array<string>")).alias(
        "seller_id"
    )
    return _distinct_seller_ids(spark.range(1, numPartitions=1).select(exploded_ids))


def _resolve_requested_ids(
    spark: SparkSession, data_dir: str, seller_ids: Sequence[str] | None
) -> DataFrame:
    if seller_ids is None:
        return get_requested_seller_ids(read_table(spark, data_dir, REQUESTS))
    return _seller_ids_to_df(spark, seller_ids)


def _resolve_entered_ids(
    spark: SparkSession, data_dir: str, seller_ids: Sequence[str] | None
) -> DataFrame:
    if seller_ids is None:
        return _distinct_seller_ids(read_table(spark, data_dir, MANUAL_UPDATES))
    return _seller_ids_to_df(spark, seller_ids)


def message_history(
    spark: SparkSession,
    data_dir: str,
    *,
    seller_ids: Sequence[str] | None = None,
    ledger_dir: str | None = None,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Return each requested seller's messages with their open state, numbered newest first."""
    tracking = read_ledger(spark, ledger_dir or data_dir, TRACKING)
    return get_numbered_messages(
        tracking, _resolve_requested_ids(spark, data_dir, seller_ids), desk
    ).select(
        "tracking_id",
        "seller_id",
        "message_no",
        "email",
        "email_type",
        "sent_text",
        "opened_text",
        "opened",
        "views",
    )


def notice_history(
    spark: SparkSession,
    data_dir: str,
    *,
    seller_ids: Sequence[str] | None = None,
    ledger_dir: str | None = None,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Return each requested seller's logged notices, numbered newest first and formatted for display."""
    # Row numbering materializes its input, so drop the unused wide columns first.
    logs = read_logs(spark, ledger_dir or data_dir).drop(
        "seller_name", "email", "defective_label", "appearance_label"
    )
    return get_numbered_notices(
        logs, _resolve_requested_ids(spark, data_dir, seller_ids), desk
    ).select(
        "notice_type",
        "log_row",
        "seller_id",
        "notice_no",
        "defective_pct",
        "appearance_pct",
        "sent_text",
        "response_text",
        "resolution_status",
        "notes",
    )


def seller_history_page(
    spark: SparkSession,
    data_dir: str,
    *,
    seller_ids: Sequence[str] | None = None,
    ledger_dir: str | None = None,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Render one escaped HTML page per requested seller, with its latest name, coloured by open state and status.

    As in `seller_history_digest`, chunks are built in parallel and the result must fit in a single 2 GB value.
    """
    tracking, logs = read_all_ledgers(spark, ledger_dir or data_dir)
    chunks = paginate_entries(
        _resolve_requested_ids(spark, data_dir, seller_ids),
        tracking,
        logs,
        HTML,
        desk,
        ENTRIES_PER_PAGE,
    )
    return render_pages(merge_pages(chunks), HTML, "html").drop("page_no", "pages")


def seller_history_html_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    seller_ids: Sequence[str] | None = None,
    ledger_dir: str | None = None,
    entries_per_page: int = ENTRIES_PER_PAGE,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Render each requested seller's history as paginated HTML, with the name and "page n of m" on every page."""
    tracking, logs = read_all_ledgers(spark, ledger_dir or data_dir)
    pages = paginate_entries(
        _resolve_requested_ids(spark, data_dir, seller_ids),
        tracking,
        logs,
        HTML,
        desk,
        entries_per_page,
    )
    return render_pages(with_page_count(pages), HTML, "html")


def seller_history_text_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    seller_ids: Sequence[str] | None = None,
    ledger_dir: str | None = None,
    entries_per_page: int = ENTRIES_PER_PAGE,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Render each requested seller's history as paginated plain text. Supports histories of any size."""
    tracking, logs = read_all_ledgers(spark, ledger_dir or data_dir)
    pages = paginate_entries(
        _resolve_requested_ids(spark, data_dir, seller_ids),
        tracking,
        logs,
        PLAIN_TEXT,
        desk,
        entries_per_page,
    )
    return render_pages(with_page_count(pages), PLAIN_TEXT, "text")


def seller_history_digest(
    spark: SparkSession,
    data_dir: str,
    *,
    seller_ids: Sequence[str] | None = None,
    ledger_dir: str | None = None,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Render one plain-text digest of messages, opens, notices and responses per requested seller.

    Chunks are built in parallel and concatenated at the end. A history with millions of entries exceeds
    the size limit of a single value; `seller_history_text_pages` has no such limit.
    """
    tracking, logs = read_all_ledgers(spark, ledger_dir or data_dir)
    chunks = paginate_entries(
        _resolve_requested_ids(spark, data_dir, seller_ids),
        tracking,
        logs,
        PLAIN_TEXT,
        desk,
        ENTRIES_PER_PAGE,
    )
    return render_pages(merge_pages(chunks), PLAIN_TEXT, "digest").drop(
        "page_no", "pages"
    )


def seller_verification(
    spark: SparkSession,
    data_dir: str,
    *,
    seller_ids: Sequence[str] | None = None,
    ledger_dir: str | None = None,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Check whether each staff-entered seller ID was ever sent a notice, and list the notice types and dates."""
    return verify_sellers(
        _resolve_entered_ids(spark, data_dir, seller_ids),
        read_logs(spark, ledger_dir or data_dir),
        desk,
    )


def seller_notice_choices(
    spark: SparkSession,
    data_dir: str,
    *,
    seller_ids: Sequence[str] | None = None,
    ledger_dir: str | None = None,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Return one numbered row per notice matching each entered seller ID, with no limit on the count."""
    return find_matching_notices(
        _resolve_entered_ids(spark, data_dir, seller_ids),
        read_logs(spark, ledger_dir or data_dir),
        desk,
    )
