"""Tests for merging open events and responses into the ledgers, and for staff-facing ledger reports."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import parse_qsl, urlsplit

import pytest

from shopwarden import Desk
from shopwarden.operators.accounts import (
    PLAIN_TEXT,
    merge_pages,
    paginate_entries,
    render_pages,
)
from shopwarden.operators.requests import get_requested_seller_ids
from shopwarden.plans.audits.notices import misdirected_responses
from shopwarden.plans.followup import merges
from shopwarden.plans.followup.engagement import (
    email_statistics,
    weekly_engagement_trend,
)
from shopwarden.plans.followup.journals import (
    get_opens_journal,
    rejected_requests,
    get_updates_journal,
)
from shopwarden.plans.followup.lookups import (
    seller_history_digest,
    seller_history_html_pages,
    seller_history_page,
    seller_history_text_pages,
)
from shopwarden.plans.followup.merges import (
    manual_status_updates,
    open_tracking_merge,
    response_status_merge,
    web_request_handling,
)
from shopwarden.plans.followup.worklists import quick_action_links, response_triage
from shopwarden.sources.keyed import KeyedTable
from shopwarden.sources.schemas import LOG_SCHEMA, MANUAL_UPDATES, REQUESTS, TRACKING
from shopwarden.sources.tables import read_all_ledgers, read_output, read_table
from shopwarden.streaming.followup import stream_open_tracking
from tests.builders import (
    FIRST,
    FIRST_LOG,
    LAST,
    SENT_AT,
    SUSPENSION_LOG,
    after,
    hit,
    response_update_request,
    history_lookup_request,
    message,
    notice,
    request_row,
    staff_update_row,
)
from tests.support import (
    collect_by_key,
    collect_records,
    read_latest_summary,
    tuples,
    write_tables,
)

OPEN_STATE_COLUMNS = ("opened", "opened_at", "view_count")
RESPONSE_COLUMNS = ("response_received", "responded_at", "resolution_status", "notes")


def test_overlapping_backlogs_count_each_open_once(spark, tmp_path):
    ledger_dir = write_tables(
        tmp_path / "ledgers", {TRACKING: [message("a"), message("b"), message("c")]}
    )
    output_dir = str(tmp_path / "out")

    def merge_backlog(name: str, hits: list) -> dict:
        backlog_dir = write_tables(tmp_path / name, {REQUESTS: hits})
        tracking_df = open_tracking_merge(
            spark, backlog_dir, ledger_dir=ledger_dir, output_dir=output_dir
        )
        return collect_by_key(tracking_df, "tracking_id", *OPEN_STATE_COLUMNS)

    first_batch = [
        hit(1, "a", after(hours=2)),
        hit(2, "a", after(hours=2)),
        hit(3, "a", after(hours=-1)),
        hit(4, "x", SENT_AT),
    ]
    assert merge_backlog("first", first_batch)["a"] == ("Yes", after(hours=2), 2)
    merged = merge_backlog(
        "second", [*first_batch[1:], hit(5, "a", after(hours=1)), hit(6, "b", SENT_AT)]
    )
    assert merged == {
        "a": ("Yes", after(hours=1), 3),
        "b": ("Yes", SENT_AT, 1),
        "c": ("No", None, 0),
    }
    rejects = collect_by_key(
        get_opens_journal(spark, output_dir).quarantine.read(), "request_id", "outcome"
    )
    assert rejects == {3: "too_early", 4: "unknown_id"}

    (stats,) = collect_records(
        email_statistics(spark, output_dir, run_at=after(days=7), output_dir=output_dir)
    )
    assert (stats["open_rate"], stats["total_views"], stats["average_views"]) == (
        "66.67%",
        4,
        "2.00",
    )
    assert (stats["last_week_emails"], stats["last_week_open_rate"]) == (0, "0%")
    assert "2 of 3 messages were opened (66.67%)" in read_latest_summary(
        output_dir, "email_statistics_summary"
    )


def test_source_and_merged_ledger_dirs_are_not_interchangeable(spark, tmp_path):
    data_dir = write_tables(tmp_path, {TRACKING: [], REQUESTS: []})
    with pytest.raises(ValueError, match="another output folder"):
        open_tracking_merge(spark, data_dir, output_dir=data_dir)
    open_tracking_merge(spark, data_dir, output_dir=f"{data_dir}/merged")
    for job in (open_tracking_merge, weekly_engagement_trend, stream_open_tracking):
        with pytest.raises(ValueError, match="merged ledgers"):
            job(spark, data_dir, ledger_dir=f"{data_dir}/merged")


def test_incremental_merge_matches_only_new_and_pending_events(
    spark, tmp_path, monkeypatch
):
    first_batch = [
        hit(1, "a", SENT_AT),
        hit(2, "later", SENT_AT),
        hit(3, "a", after(hours=-1)),
        response_update_request(4, SENT_AT, "8"),
    ]
    second_batch = [first_batch[0], first_batch[2], hit(5, "a", SENT_AT)]
    ledger_dir = write_tables(tmp_path / "ledgers", {TRACKING: [message("a")]})
    output_dir = str(tmp_path / "out")
    web_request_handling(
        spark,
        write_tables(tmp_path / "first", {REQUESTS: first_batch}),
        ledger_dir=ledger_dir,
        output_dir=output_dir,
    )

    request_ids_per_call = []
    original_match_opens = merges.match_opens

    def spy_match_opens(hits, tracking):
        request_ids_per_call.append(tuples(hits, "request_id"))
        return original_match_opens(hits, tracking)

    monkeypatch.setattr(merges, "match_opens", spy_match_opens)
    write_tables(
        tmp_path / "ledgers",
        {TRACKING: [message("a"), message("later")], FIRST_LOG: [notice(2, "8")]},
    )
    results = []
    for backlog, target_dir in [
        (second_batch, output_dir),
        ([*first_batch, second_batch[-1]], f"{output_dir}-at-once"),
    ]:
        data_dir = write_tables(tmp_path / str(len(backlog)), {REQUESTS: backlog})
        assert web_request_handling(
            spark, data_dir, ledger_dir=ledger_dir, output_dir=target_dir
        ).count() == len(backlog)
        ledger_dfs = [
            read_table(spark, target_dir, ledger) for ledger in (TRACKING, FIRST_LOG)
        ]
        results.append(
            [
                *map(tuples, ledger_dfs),
                tuples(
                    rejected_requests(spark, target_dir).read(), "request_id", "outcome"
                ),
            ]
        )
    assert request_ids_per_call[0] == [(2,), (5,)]
    assert results[0] == results[1] and results[0][-1] == [(3, "too_early")]


def test_next_merge_recovers_from_failure_between_table_upserts(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path, {TRACKING: [message("a")], REQUESTS: [hit(1, "a", SENT_AT)]}
    )
    original_upsert = KeyedTable.upsert

    def fail_on_tallies_upsert(table, *args):
        if table.table.name == "open_tallies":
            raise ConnectionError("stopped")
        original_upsert(table, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "upsert", fail_on_tallies_upsert)
        open_tracking_merge(spark, data_dir, output_dir=tmp_path / "out")
    write_tables(tmp_path, {REQUESTS: [hit(2, "a", SENT_AT)]})
    assert tuples(
        open_tracking_merge(spark, data_dir, output_dir=tmp_path / "out"), "view_count"
    ) == [(2,)]


def test_late_arriving_notes_overwrite_older_notes(spark, tmp_path):
    first_batch = [
        staff_update_row(1, after(hours=1), "Pending", "old"),
        staff_update_row(2, after(hours=3), "Resolved"),
    ]
    for backlog in (
        first_batch,
        [staff_update_row(3, after(hours=2), "In Progress", "newer")],
    ):
        data_dir = write_tables(
            tmp_path, {FIRST_LOG: [notice(2)], MANUAL_UPDATES: backlog}
        )
        final_flags = tuples(
            manual_status_updates(spark, data_dir, output_dir=tmp_path / "out"),
            "update_id",
            "is_final",
        )
    assert final_flags == [(3, False)]
    log_df = read_table(spark, tmp_path / "out", FIRST_LOG)
    assert tuples(log_df, "resolution_status", "notes") == [("Resolved", "newer")]


def test_every_update_request_is_applied_or_quarantined(spark, medium_data, tmp_path):
    response_status_merge(spark, medium_data, output_dir=tmp_path)
    journal = get_updates_journal(spark, str(tmp_path))
    applied_count = sum(
        updates
        for (updates,) in tuples(
            journal.tallies.read().filter("NOT by_staff"), "updates"
        )
    )
    rejects = tuples(journal.quarantine.read().filter("NOT by_staff"), "outcome")
    request_count = (
        read_table(spark, medium_data, REQUESTS)
        .filter("params.action = 'updateResponse'")
        .count()
    )
    assert applied_count + len(rejects) == request_count and ("invalid",) in rejects


def test_response_updates_only_first_row_and_blank_notes_do_not_overwrite(
    spark, tmp_path
):
    tables = {
        FIRST_LOG: [
            notice(9, "7", seller_name="later"),
            notice(4, "7.0", seller_name="first"),
        ],
        REQUESTS: [
            response_update_request(
                99, after(hours=2), "007", status="Pending", notes="called"
            )
        ],
        MANUAL_UPDATES: [
            staff_update_row(1, after(hours=2), " Resolved ", notes=" "),
            staff_update_row(2, after(hours=1), "In Progress", notes="logged late"),
            staff_update_row(3, after(hours=3), " "),
            staff_update_row(4, after(hours=3), "Resolved", email_type=LAST),
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    output_dir = str(tmp_path / "out")
    expected = {
        4: ("first", "Yes", after(hours=2), "Resolved", "called"),
        9: ("later", "No", None, "Pending", ""),
    }
    for job in (response_status_merge, manual_status_updates):
        job(spark, data_dir, output_dir=output_dir)
        assert (
            collect_by_key(
                read_table(spark, output_dir, FIRST_LOG),
                "log_row",
                "seller_name",
                *RESPONSE_COLUMNS,
            )
            == expected
        )
        rejects = collect_by_key(
            get_updates_journal(spark, output_dir).quarantine.read(),
            "update_id",
            "outcome",
        )
        assert rejects == {3: "no_status", 4: "type_not_sent"}


def test_response_to_repeated_notice_is_reported_as_misdirected(spark, tmp_path):
    tables = {
        FIRST_LOG: [
            notice(2),
            notice(3, sent_at=after(seconds=2)),
            notice(8, "07", sent_at=after(weeks=6)),
        ],
        REQUESTS: [
            response_update_request(1, after(days=1)),
            response_update_request(2, after(weeks=6, days=1)),
        ],
        MANUAL_UPDATES: [],
    }
    assert tuples(misdirected_responses(spark, write_tables(tmp_path, tables))) == [
        ("link", 2, FIRST, 2, 8, 6)
    ]


def test_quick_action_links_advance_notice_to_resolved(spark, tmp_path):
    ledger_dir = write_tables(
        tmp_path / "ledgers", {SUSPENSION_LOG: [notice(2, " a&b=c é ")]}
    )
    output_dir = str(tmp_path / "out")
    current_dir = ledger_dir
    steps = []
    for click in range(3):
        ((label, url),) = tuples(
            quick_action_links(spark, current_dir), "link_label", "url"
        )
        click_request = request_row(
            click, after(hours=click), **dict(parse_qsl(urlsplit(url).query))
        )
        backlog_dir = write_tables(tmp_path / str(click), {REQUESTS: [click_request]})
        ((outcome,),) = tuples(
            web_request_handling(
                spark, backlog_dir, ledger_dir=ledger_dir, output_dir=output_dir
            ),
            "outcome",
        )
        steps.append((label, outcome))
        current_dir = output_dir
    assert steps == [
        ("Mark Responded", "applied"),
        ("Mark Resolved", "applied"),
        ("View History", "found"),
    ]
    notes = tuples(read_table(spark, output_dir, SUSPENSION_LOG), "notes")
    assert notes == [("Updated via direct action on 2025/09/01 10:00:00",)]


def test_unprocessable_requests_are_quarantined(spark, tmp_path):
    requests = [
        hit(1, "a", SENT_AT),
        hit(2, "x", SENT_AT),
        response_update_request(3, SENT_AT, emailType=""),
        response_update_request(4, after(seconds=-1)),
        request_row(5, SENT_AT, action="help"),
        history_lookup_request(6, "007"),
    ]
    data_dir = write_tables(
        tmp_path, {REQUESTS: requests, TRACKING: [message("a")], FIRST_LOG: [notice(2)]}
    )
    output_dir = str(tmp_path / "out")
    outcomes = collect_by_key(
        web_request_handling(spark, data_dir, output_dir=output_dir),
        "request_id",
        "outcome",
    )
    rejects = {2: "unknown_id", 3: "invalid", 4: "too_early", 5: "ignored"}
    assert outcomes == {1: "applied", 6: "not_found", **rejects}

    next_backlog_dir = write_tables(
        tmp_path / "next", {REQUESTS: [*requests[:2], hit(7, "y", SENT_AT)]}
    )
    web_request_handling(
        spark, next_backlog_dir, ledger_dir=data_dir, output_dir=output_dir
    )
    assert collect_by_key(
        rejected_requests(spark, output_dir).read(), "request_id", "outcome"
    ) == {**rejects, 7: "unknown_id"}
    assert tuples(read_table(spark, output_dir, TRACKING), "view_count") == [(1,)]


def test_triaged_logs_preserve_all_columns(spark, tmp_path):
    data_dir = write_tables(tmp_path, {FIRST_LOG: [notice(2)]})
    output_dir = str(tmp_path / "out")
    response_triage(spark, data_dir, output_dir=output_dir)
    added_columns = set(read_output(spark, output_dir, "triaged_logs").columns) ^ set(
        LOG_SCHEMA.fieldNames()
    )
    assert added_columns == {"email_type", "action_required", "row_class"}
    with pytest.raises(ValueError, match="base URL"):
        quick_action_links(spark, data_dir, desk=Desk(base_url=""))


@pytest.fixture(scope="module")
def history_data(tmp_path_factory) -> str:
    metrics = {
        "defective_rate": 0.0425,
        "defective_label": "Critical",
        "consecutive_defective_weeks": 5,
    }
    response = {
        "response_received": "Yes",
        "responded_at": after(days=2),
        "resolution_status": "Resolved",
    }
    open_state = {"opened": "Yes", "opened_at": after(days=2), "view_count": 3}
    # These values contain synthetic markup that must be escaped in HTML output.
    tables = {
        REQUESTS: [
            history_lookup_request(1, " 7"),
            history_lookup_request(2, "7"),
            history_lookup_request(3, "<u>\n7"),
        ],
        TRACKING: [
            message("a", email="<s>"),
            message("b", sent_at=after(days=1), **open_state),
        ],
        FIRST_LOG: [notice(2, seller_name="Old name")],
        SUSPENSION_LOG: [
            notice(
                2,
                seller_name="<i>New",
                sent_at=after(days=1),
                notes="<script>",
                **metrics,
                **response,
            )
        ],
    }
    return write_tables(tmp_path_factory.mktemp("history"), tables)


def test_digest_lists_entries_newest_first(spark, history_data):
    digests = collect_by_key(
        seller_history_digest(spark, history_data), "seller_id", "digest"
    )
    assert digests.pop("7").splitlines() == [
        "History of seller 7",
        "",
        "Messages, newest first:",
        "1. Send First Warning, sent 2025/09/02 09:00:00 to a@shop.example",
        "   Opened 2025/09/03 09:00:00, views: 3",
        "2. Send First Warning, sent 2025/09/01 09:00:00 to <s>",
        "   Not opened, views: 0",
        "",
        "Notices, newest first:",
        "1. Suspension, sent 2025/09/02 09:00:00 to <i>New at a@shop.example",
        "   Defective: 4.25% [Critical], weeks in a row: 5",
        "   Appearance: 0.00% [], weeks in a row: ",
        "   Response received 2025/09/03 09:00:00, status: Resolved",
        "   Notes: <script>",
        "2. First Warning, sent 2025/09/01 09:00:00 to Old name at a@shop.example",
        "   Defective: 0.00% [], weeks in a row: ",
        "   Appearance: 0.00% [], weeks in a row: ",
        "   No response, status: Pending",
    ]
    assert list(digests.values()) == ["No messages or notices found for seller <u> 7."]


def test_history_page_escapes_ledger_text_and_sets_css_class_by_status(
    spark, history_data
):
    pages = collect_by_key(
        seller_history_page(spark, history_data), "seller_id", "html"
    )
    tags = []
    parser = HTMLParser()
    parser.handle_starttag = lambda tag, attributes: tags.append(
        (tag, dict(attributes).get("class"))
    )
    parser.feed("".join(pages.values()))
    assert not {"s", "u", "i", "script"} & {tag for tag, _ in tags}
    assert [css_class for _, css_class in tags if css_class] == [
        "opened",
        "unopened",
        "resolved",
        "no_response",
    ]
    assert "<p>&lt;i&gt;New</p>" in pages["7"]


def test_pagination_includes_each_entry_exactly_once(spark, awkward_data, many_slices):
    digests = collect_by_key(
        seller_history_digest(spark, awkward_data),
        "seller_id",
        "messages",
        "notices",
        "digest",
    )
    pages = collect_records(
        seller_history_text_pages(spark, awkward_data, entries_per_page=7).filter(
            "seller_id = '7'"
        )
    )
    message_count, notice_count, _ = digests["7"]
    assert len(pages) > 5 and all(
        max(page["messages"], page["notices"]) <= 7 for page in pages
    )
    entry_numbers = [
        int(number)
        for page in pages
        for number in re.findall(r"^(\d+)\. ", page["text"], re.MULTILINE)
    ]
    assert sorted(entry_numbers) == sorted(
        [*range(1, message_count + 1), *range(1, notice_count + 1)]
    )

    seller_ids_df = get_requested_seller_ids(read_table(spark, awkward_data, REQUESTS))
    tracking_df, logs_df = read_all_ledgers(spark, awkward_data)
    short_pages_df = paginate_entries(
        seller_ids_df, tracking_df, logs_df, PLAIN_TEXT, Desk(), entries_per_page=3
    )
    merged_df = render_pages(merge_pages(short_pages_df), PLAIN_TEXT, "digest")
    assert (
        collect_by_key(merged_df, "seller_id", "messages", "notices", "digest")
        == digests
    )


def test_long_history_renders_as_single_page_or_numbered_pages(spark, tmp_path):
    log_rows = [
        notice(n, seller_name=f"Name {n}", sent_at=after(minutes=n))
        for n in range(2001)
    ]
    data_dir = write_tables(tmp_path, {FIRST_LOG: log_rows})
    ((name, html),) = tuples(
        seller_history_page(spark, data_dir, seller_ids=["7"]), "seller_name", "html"
    )
    assert (
        name == "Name 2000" and "<h1>History of seller 7</h1><p>Name 2000</p>" in html
    )
    assert re.findall(r'<li value="(\d+)"', html) == list(map(str, range(1, 2002)))
    pages = collect_by_key(
        seller_history_html_pages(spark, data_dir, seller_ids=["7"]), "page_no", "html"
    )
    assert [page.count("<li ") for page in pages.values()] == [2000, 1]
    assert all(
        f"page {page_no} of 2</h1><p>Name 2000</p>" in page
        for page_no, page in pages.items()
    )
