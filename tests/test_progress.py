"""Tests for the end-to-end follow-up run: matching notices to messages and tracking each notice's stage."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopwarden.operators.carriers import match_notices_to_messages
from shopwarden.plans.followup.journals import get_opens_journal, get_updates_journal
from shopwarden.plans.followup.merges import follow_up_run
from shopwarden.sources.schemas import MANUAL_UPDATES, REQUESTS, TRACKING
from shopwarden.sources.tables import read_output
from tests.builders import (
    FIRST,
    FIRST_LOG,
    LAST,
    SENT_AT,
    after,
    hit,
    response_update_request,
    message,
    notice,
    staff_update_row,
)
from tests.support import counting_rows, make_df, collect_by_key, tuples, write_tables


def get_tracking_ids_by_log_row(spark, notices: list, messages: list) -> dict:
    logs_df = make_df(spark, FIRST_LOG, notices).withColumn("email_type", F.lit(FIRST))
    return collect_by_key(
        match_notices_to_messages(logs_df, make_df(spark, TRACKING, messages)),
        "log_row",
        "tracking_id",
    )


def test_notice_matches_latest_message_within_preceding_ten_minutes(spark):
    messages = [
        message("b", "007", email="x@shop.example, a@shop.example\t,,a@shop.example"),
        message("c", "7.0"),
        message("earlier", sent_at=after(seconds=-5)),
        message("a, other type", email_type=LAST),
        message("a, never sent", sent_at=None),
        message("blank", " "),
    ]
    notices = [
        notice(log_row, sent_at=after(seconds=delay))
        for log_row, delay in enumerate([-6, -1, 0, 600, 600.000001])
    ]
    notices += [
        notice(5, email=" x@shop.example"),
        notice(6, email="A@shop.example"),
        notice(7, email=""),
    ]
    notices += [notice(8, " "), notice(9, None), notice(10, sent_at=None)]
    assert get_tracking_ids_by_log_row(spark, notices, messages) == {
        1: "earlier",
        2: "b",
        3: "b",
        5: "b",
    }


def test_matching_avoids_join_explosion_for_skewed_seller(spark, many_slices):
    timestamps = [after(seconds=n / 100) for n in range(5000)]
    messages = [
        message(str(n), sent_at=timestamp)
        for n, timestamp in enumerate(timestamps)
        if n % 1000 == 0
    ]
    with counting_rows(spark) as row_counts:
        tracking_ids = get_tracking_ids_by_log_row(
            spark,
            [notice(n, sent_at=timestamp) for n, timestamp in enumerate(timestamps)],
            messages,
        )
    assert (
        tracking_ids == {n: str(n - n % 1000) for n in range(5000)}
        and row_counts["shuffled"] < 3 * 5000
    )


def test_follow_up_run_publishes_every_stage_and_is_idempotent(spark, tmp_path):
    tables = {
        TRACKING: [message(f"m{n}", str(n)) for n in (1, 2, 4, 5)],
        FIRST_LOG: [notice(n, str(n)) for n in range(1, 6)],
        REQUESTS: [
            response_update_request(1, SENT_AT, "1"),
            hit(2, "m4", SENT_AT),
            hit(3, "m5", after(seconds=-1)),
        ],
        MANUAL_UPDATES: [
            staff_update_row(1, SENT_AT, " Pending ", seller_id="2"),
            staff_update_row(2, SENT_AT, " ", seller_id="3"),
        ],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    output_dir = str(tmp_path / "output")
    for _ in range(2):
        assert tuples(
            follow_up_run(spark, data_dir, output_dir=output_dir).drop("email_type")
        ) == [
            (1, "m1", False, "Yes", "Resolved", "resolved"),
            (2, "m2", False, "Yes", "Pending", "answered"),
            (3, None, None, "No", "Pending", "untracked"),
            (4, "m4", True, "No", "Pending", "opened"),
            (5, "m5", False, "No", "Pending", "unopened"),
        ]
    assert (
        collect_by_key(
            read_output(spark, output_dir, TRACKING.name), "tracking_id", "view_count"
        )["m4"]
        == 1
    )
    assert tuples(
        read_output(spark, output_dir, "notice_progress"), "seller_id", "email"
    )[0] == ("1", "a@shop.example")
    assert tuples(
        get_opens_journal(spark, output_dir).quarantine.read(), "request_id", "outcome"
    ) == [(3, "too_early")]
    assert tuples(
        get_updates_journal(spark, output_dir).quarantine.read(), "update_id", "outcome"
    ) == [(2, "no_status")]
