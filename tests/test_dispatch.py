"""Tests for dispatch outputs. Failures and reruns must not lose or duplicate notices."""

from __future__ import annotations

import re
from datetime import timedelta
from pathlib import Path

import pytest

from shopwarden import Desk
from shopwarden.plans.dispatch.ledgers import LedgerStore
from shopwarden.plans.dispatch.runs import (
    notice_dispatch_run,
    notice_log_append,
    notice_outbox,
    resume_dispatch,
    tracking_ledger_append,
    weekly_run_end_to_end,
)
from shopwarden.plans.dispatch.sheets import (
    mail_quota_plan,
    notice_html_bodies,
    readiness_audit,
    report_sheet_import,
    sheet_edit_audit,
)
from shopwarden.policy import DEFAULT_RUN_AT, NO_ACTION
from shopwarden.sources import schemas
from shopwarden.sources.schemas import (
    CONTACTS,
    HISTORY,
    SELLERS,
    SHEET,
    TEMPLATES,
    TRACKING,
)
from shopwarden.sources.tables import read_output, read_table
from tests.builders import (
    FIRST,
    FIRST_LOG,
    HEADER_ROW,
    LAST,
    SUSPEND,
    message,
    utc_midnight,
    monday,
    notice,
    weekly_snapshot_rows,
    sheet_row,
    snapshot_row,
    templates,
)
from tests.support import (
    collect_by_key,
    collect_records,
    read_latest_summary,
    tuples,
    write_tables,
)

SHEET_ROWS = [
    HEADER_ROW,
    sheet_row(2, FIRST, "a@shop.example", seller_name="Tom & Jo"),
    sheet_row(3, LAST, "a@shop.example, bad, b@shop.example"),
    sheet_row(4, SUSPEND, "a@shop.example,a@shop.example"),
    sheet_row(5, FIRST, "bad"),
    sheet_row(6, FIRST, None),
    sheet_row(7, NO_ACTION, None),
    sheet_row(8, NO_ACTION, "a@shop.example"),
    sheet_row(9, "Something Else", "a@shop.example"),
    sheet_row(10, FIRST, "a@shop.example", seller_id="2", seller_name="pasted again"),
    {"row_no": 11, "cells": ["too", "short"]},
]
ONE_HOUR_LATER = DEFAULT_RUN_AT + timedelta(hours=1)


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("sheet"), {SHEET: SHEET_ROWS, TEMPLATES: templates()}
    )


@pytest.fixture(scope="module")
def dispatched(spark, data, tmp_path_factory) -> LedgerStore:
    ledgers = LedgerStore(spark, str(tmp_path_factory.mktemp("ledgers")))
    notice_dispatch_run(spark, data, ledger_dir=ledgers.folder)
    return ledgers


def collect_ledger_rows(ledgers: LedgerStore) -> list:
    return [
        tuples(df)
        for df in (ledgers.tracking(), ledgers.logs().drop("log_row"), ledgers.outbox())
    ]


def test_writes_counters_and_summary(spark, dispatched):
    assert tuples(read_output(spark, dispatched.folder, "dispatch_counters")) == [
        (10, 4, 2, 1, 1, 2, 2, 4, 5)
    ]
    summary = read_latest_summary(dispatched.folder, "dispatch_summary")
    assert "10 sheet rows" in summary and "5 mails in the outbox" in summary


def test_message_is_tracked_once_and_logged_per_valid_address(dispatched):
    tracking_ids = collect_by_key(dispatched.tracking(), "seller_id", "tracking_id")
    assert (
        sorted(tracking_ids) == ["2", "3", "4", "5"]
        and len(set(tracking_ids.values())) == 4
    )
    assert tuples(
        dispatched.logs(),
        "seller_id",
        "recipient_pos",
        "email_type",
        "email",
        "tracking_id",
    ) == [
        ("2", 0, FIRST, "a@shop.example", tracking_ids["2"]),
        ("3", 0, LAST, "a@shop.example", tracking_ids["3"]),
        ("3", 2, LAST, "b@shop.example", tracking_ids["3"]),
        ("4", 0, SUSPEND, "a@shop.example", tracking_ids["4"]),
        ("4", 1, SUSPEND, "a@shop.example", tracking_ids["4"]),
    ]


def test_email_has_subject_bodies_and_tracking_pixel(dispatched):
    (email,) = collect_records(dispatched.outbox().filter("row_no = 2"))
    assert (email["subject"], email["text_body"]) == (
        "First Warning for Tom & Jo",
        "Tom & Jo: neither",
    )
    tracking_pixel = f'<img src="https://hooks.example/exec?id={email["tracking_id"]}&amp;action=open"'
    assert email["html_body"].startswith(f"<p>Tom &amp; Jo</p>{tracking_pixel}")


def test_quarantines_invalid_rows_and_addresses(dispatched):
    expected_reasons = {
        5: "no_valid_address",
        6: "no_email",
        7: "no_email",
        9: "unknown_action",
        11: "short_row",
    }
    assert (
        collect_by_key(dispatched.read(schemas.REJECTED_ROWS), "row_no", "reason")
        == expected_reasons
    )
    assert tuples(
        dispatched.read(schemas.REJECTED_ADDRESSES), "row_no", "recipient"
    ) == [(3, "bad"), (5, "bad")]


def test_rerun_is_idempotent(spark, data, dispatched):
    rows_before = collect_ledger_rows(dispatched)
    files_before = set(Path(dispatched.folder).rglob("*"))
    assert (
        notice_outbox(
            spark, data, ledger_dir=dispatched.folder, run_at=ONE_HOUR_LATER
        ).count()
        == 5
    )
    assert (
        collect_ledger_rows(dispatched) == rows_before
        and set(Path(dispatched.folder).rglob("*")) == files_before
    )
    assert dispatched.read(schemas.REJECTED_ROWS).count() == 5
    assert dispatched.read(schemas.REJECTED_ADDRESSES).count() == 2


def test_new_week_does_not_read_files_from_earlier_weeks(spark, data, tmp_path):
    ledger_dir = tmp_path / "ledgers"
    notice_dispatch_run(spark, data, ledger_dir=ledger_dir)
    # Corrupt the first run's files so that any attempt to read them fails.
    original_contents = {
        path: path.read_bytes()
        for path in ledger_dir.rglob("*.parquet")
        if path.is_file()
    }
    for path in original_contents:
        path.write_bytes(b"not to be opened")
    rows = [
        sheet_row(n, email=email, date_kpi="2025-09-22")
        for n, email in [(2, "a@shop.example"), (3, "bad")]
    ]
    next_week_dir = write_tables(
        tmp_path / "next", {SHEET: rows, TEMPLATES: templates()}
    )
    assert tuples(
        notice_dispatch_run(spark, next_week_dir, ledger_dir=ledger_dir),
        "tracking_rows",
        "outbox_rows",
    ) == [(2, 1)]
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert tuples(read_table(spark, ledger_dir, FIRST_LOG), "log_row") == [(1,), (2,)]
    both_weeks_dir = write_tables(
        tmp_path / "both", {SHEET: [rows[0], SHEET_ROWS[2]], TEMPLATES: templates()}
    )
    assert tuples(
        notice_dispatch_run(spark, both_weeks_dir, ledger_dir=ledger_dir),
        "tracking_rows",
        "outbox_rows",
    ) == [(2, 3)]


def test_dispatch_does_not_duplicate_manually_appended_rows(
    spark, data, dispatched, tmp_path
):
    for job in (tracking_ledger_append, notice_log_append, notice_dispatch_run):
        job(spark, data, ledger_dir=tmp_path)
    assert collect_ledger_rows(
        LedgerStore(spark, str(tmp_path))
    ) == collect_ledger_rows(dispatched)


@pytest.mark.parametrize(
    "step", ["append_tracking", "append_notice_logs", "append_outbox"]
)
def test_dispatch_resumes_after_partial_write_without_sheet(
    spark, data, dispatched, tmp_path, monkeypatch, step
):
    ledgers = LedgerStore(spark, str(tmp_path / "ledgers"))
    original_write = getattr(LedgerStore, step)

    def fail_after_partial_write(self, messages_df, *args):
        original_write(self, messages_df.filter("row_no = 3"), *args)
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(LedgerStore, step, fail_after_partial_write)
        notice_dispatch_run(spark, data, ledger_dir=ledgers.folder)
    assert ledgers.outbox().count() == (2 if step == "append_outbox" else 0)

    templates_only_dir = write_tables(tmp_path / "later", {TEMPLATES: templates()})
    result_df = resume_dispatch(spark, templates_only_dir, ledger_dir=ledgers.folder)
    counts = collect_by_key(
        result_df, "row_no", "tracking_rows", "log_rows", "outbox_rows"
    )
    assert counts == {2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 2, 2), 5: (1, 0, 0)}
    assert collect_ledger_rows(ledgers) == collect_ledger_rows(dispatched)


def test_header_only_sheet_produces_zero_counts_and_empty_ledgers(spark, tmp_path):
    ledger_dir = str(tmp_path / "ledgers")
    counters_df = notice_dispatch_run(
        spark,
        write_tables(tmp_path, {SHEET: [HEADER_ROW], TEMPLATES: []}),
        ledger_dir=ledger_dir,
    )
    assert tuples(counters_df) == [(0,) * 9]
    for table in [TRACKING, *schemas.LOGS.values(), schemas.OUTBOX]:
        assert read_table(spark, ledger_dir, table).isEmpty()


def test_blank_base_url_fails_before_writing(spark, data, tmp_path):
    with pytest.raises(ValueError, match="base URL"):
        notice_dispatch_run(spark, data, ledger_dir=tmp_path, desk=Desk(base_url=" "))
    assert not any(tmp_path.iterdir())


def test_appends_to_existing_tracking_ledger(spark, tmp_path):
    data = write_tables(
        tmp_path, {SHEET: SHEET_ROWS, TRACKING: [message("old", opened="yes")]}
    )
    ledger_dir = tmp_path / "out"
    appended_rows = tuples(tracking_ledger_append(spark, data, ledger_dir=ledger_dir))
    assert (
        tuples(
            tracking_ledger_append(
                spark, data, ledger_dir=ledger_dir, run_at=ONE_HOUR_LATER
            )
        )
        == appended_rows
    )
    stored_df = read_table(spark, ledger_dir, TRACKING)
    assert stored_df.count() == 5
    assert tuples(stored_df.filter("tracking_id = 'old'")) == tuples(
        read_table(spark, data, TRACKING)
    )
    for _, tracking_id, *_, pixel_url in appended_rows:
        assert re.fullmatch("[0-9a-f-]{36}", tracking_id)
        assert pixel_url == f"https://hooks.example/exec?id={tracking_id}&action=open"
    salted_df = tracking_ledger_append(
        spark, data, desk=Desk(id_salt="made up for the test")
    )
    assert not {row[1] for row in appended_rows} & {row[1] for row in tuples(salted_df)}


def test_appends_log_rows_after_existing_rows_in_sheet_order(
    spark, tmp_path, many_slices
):
    ledger_dir = str(tmp_path / "out")
    recipients = "a@shop.example,b@shop.example"
    week_one_tables = {
        SHEET: [sheet_row(n * 10**17, email=recipients) for n in (9, 2, 5)],
        FIRST_LOG: [notice(40), notice(3)],
    }
    data = write_tables(tmp_path / "one", week_one_tables)
    appended_rows = tuples(
        notice_log_append(spark, data, ledger_dir=ledger_dir),
        "row_no",
        "recipient_pos",
        "log_row",
    )
    assert [log_row for *_, log_row in appended_rows] == [41, 42, 43, 44, 45, 46]
    assert (
        tuples(
            notice_log_append(spark, data, ledger_dir=ledger_dir),
            "row_no",
            "recipient_pos",
            "log_row",
        )
        == appended_rows
    )

    week_two_dir = write_tables(
        tmp_path / "two", {SHEET: [sheet_row(2, date_kpi="2025-09-22")]}
    )
    assert tuples(
        notice_log_append(spark, week_two_dir, ledger_dir=ledger_dir), "log_row"
    ) == [(47,)]
    stored_df = read_table(spark, ledger_dir, FIRST_LOG)
    assert stored_df.count() == 9
    assert tuples(stored_df.filter("log_row <= 40")) == tuples(
        read_table(spark, data, FIRST_LOG)
    )

    with pytest.raises(ValueError, match="row numbers"):
        LedgerStore(spark, ledger_dir).adopt_logs(
            write_tables(tmp_path / "too late", {FIRST_LOG: [notice(41)]})
        )


def test_weekly_run_is_idempotent_across_rerun_and_csv_reimport(spark, tmp_path):
    tables = {
        HISTORY: [
            *weekly_snapshot_rows("12", "X"),
            *weekly_snapshot_rows("12AP", "X"),
            snapshot_row("13", monday(1), 1, 900, 100_000),
        ],
        SELLERS: [],
        CONTACTS: [
            {"seller_id": seller_id, "email": "a@shop.example"}
            for seller_id in ("12", "12AP", "13")
        ],
        TEMPLATES: templates(),
    }
    data = write_tables(tmp_path, tables)
    ledgers = LedgerStore(spark, str(tmp_path / "out"))
    for offset in (timedelta(hours=-8), timedelta(days=2)):
        emails_df = weekly_run_end_to_end(
            spark,
            data,
            run_at=utc_midnight(monday(1)) + offset,
            output_dir=ledgers.folder,
        )
        assert tuples(emails_df, "seller_id") == [("12",), ("13",)]
    export_path = f"{ledgers.folder}/quality_report_csv/{monday(1)}"
    notice_dispatch_run(spark, data, sheet_csv=export_path, ledger_dir=ledgers.folder)
    assert collect_by_key(ledgers.logs(), "seller_id", "defective_rate") == {
        "12": 0.05,
        "13": 0.00001,
    }
    assert ledgers.outbox().count() == 2


def test_renders_html_placeholders(spark, tmp_path):
    body = "{seller_name}|{defective_pct} {defective_class}|{longest_streak}|{suspension_date}|{appearance_limit}"
    cells = {
        "defective_rate_30d": "0.01005",
        "defective_30d_label": "Historical",
        "consecutive_appearance_weeks": "05",
    }
    row = sheet_row(2, seller_name="<{seller_id}>", **cells)
    data = write_tables(tmp_path, {SHEET: [row], TEMPLATES: templates(body)})
    late_run_at = DEFAULT_RUN_AT + timedelta(hours=15)
    rendered_df = notice_html_bodies(
        spark, data, run_at=late_run_at, desk=Desk(suspension_starts_hours=24)
    )
    assert tuples(rendered_df) == [
        (2, "defective", "&lt;{seller_id}&gt;|1.00% historical|5|2025年09月17日|0.75%")
    ]


def test_readiness_audit_and_sheet_import_do_not_write_ledgers(spark, data, tmp_path):
    assert tuples(readiness_audit(spark, data, output_dir=tmp_path)) == [
        (7, 4, 1, 1, 6, 1, 0)
    ]
    assert "6 given, 1 missing" in read_latest_summary(tmp_path, "readiness_summary")
    assert report_sheet_import(spark, data, output_dir=tmp_path).count() == 9
    assert tuples(read_output(spark, tmp_path, "short_rows")) == [
        (11, ["too", "short"])
    ]
    output_names = {path.stem for path in tmp_path.iterdir()}
    assert output_names == {
        "readiness",
        "readiness_summary",
        "imported_report",
        "short_rows",
    }


def test_sheet_edit_audit_flags_invalid_cells(spark, tmp_path):
    rows = [
        sheet_row(2, consecutive_defective_weeks="1"),
        sheet_row(
            3,
            SUSPEND,
            consecutive_defective_weeks="4",
            defective_rate_30d="#N/A",
            date_kpi="2025-09-08",
        ),
    ]
    assert tuples(
        sheet_edit_audit(spark, write_tables(tmp_path, {SHEET: rows})),
        "row_no",
        "cell",
        "finding",
    ) == [
        (3, "#N/A", "unreadable"),
        (3, "2025-09-08", "other_week"),
        (3, SUSPEND, "off_ladder"),
    ]


def test_daily_quota_defers_lowest_severity_emails(spark, data):
    plan = tuples(
        mail_quota_plan(spark, data, daily_quota=2),
        "send_no",
        "email_type",
        "send_date",
    )
    assert [(email_type, send_date.day) for _, email_type, send_date in plan] == [
        *[(SUSPEND, 15)] * 2,
        *[(LAST, 16)] * 2,
        (FIRST, 17),
    ]


def test_flags_suspension_notice_scheduled_after_suspension_date(spark, data):
    plan_df = mail_quota_plan(
        spark, data, daily_quota=1, desk=Desk(suspension_starts_hours=12)
    )
    assert [
        is_late for _, is_late in tuples(plan_df, "send_no", "after_suspension")
    ] == [False, True, False, False, False]
