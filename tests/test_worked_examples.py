"""Small test cases with expected results computed by hand from the rules, independent of any SQL query or other job."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from decimal import Decimal

import pytest

from shopwarden.cli import jobs
from shopwarden.policy import DEFAULT_RUN_AT, NO_ACTION
from shopwarden.sources.schemas import (
    CONTACTS,
    LOADED_HISTORY,
    MANUAL_UPDATES,
    REQUESTS,
    SELLERS,
    TRACKING,
)
from tests.builders import (
    FIRST,
    FIRST_LOG,
    LAST,
    LAST_LOG,
    SENT_AT,
    SUSPEND,
    SUSPENSION_LOG,
    after,
    hit,
    response_update_request,
    history_lookup_request,
    message,
    utc_midnight,
    monday,
    notice,
    weekly_snapshot_rows,
    snapshot_row,
    staff_update_row,
)
from tests.support import tuples, write_tables

DEFECTIVE, APPEARANCE = "defective", "appearance"
THIS_WEEK = monday(26)

# Weeks 19 to 26. Every breach is 50 issues in 1,000 lines.
ESCALATION_HISTORY = [
    *weekly_snapshot_rows("over", "_" * 18 + "_XXXXXXX", "." * 25 + "X"),
    *weekly_snapshot_rows("gap", "_" * 18 + "___XX_XX"),
    *weekly_snapshot_rows("backAP", "_" * 18 + "XXXXX..X"),
    *weekly_snapshot_rows("better", "_" * 18 + "_____XX."),
    *weekly_snapshot_rows("gone", "_" * 18 + "______X_"),
    *weekly_snapshot_rows("calm", "_" * 18 + "______.."),
]
SELLERS_WITH_OWNER = [
    {"seller_id": seller_id, "market": "JP", "seller_owner_name": "Aoi"}
    for seller_id in ("over", "gap", " gap")
]


@pytest.fixture
def run(spark, tmp_path_factory) -> Callable[..., list[tuple]]:
    """Run a job on the given tables and return its sorted rows. History and sellers default to the data above."""

    def run_job(job_name: str, tables: dict | None = None, **options) -> list[tuple]:
        data_dir = write_tables(
            tmp_path_factory.mktemp(job_name),
            {
                LOADED_HISTORY: ESCALATION_HISTORY,
                SELLERS: SELLERS_WITH_OWNER,
                **(tables or {}),
            },
        )
        return tuples(jobs()[job_name](spark, data_dir, **options))

    return run_job


def test_current_status_compares_rounded_rates_strictly(run):
    history = [
        snapshot_row("at the limits", THIS_WEEK, 1000, 250, 33_333),
        snapshot_row("gap", THIS_WEEK, 1, 1, 32),
        snapshot_row("gap ", THIS_WEEK, 1, None, 32),
        snapshot_row("no deliveries", THIS_WEEK, 5, 5, 0),
        snapshot_row("last week", monday(25), 50),
    ]
    null_seller_attrs = (None,) * 4
    assert run("current_seller_status", {LOADED_HISTORY: history}) == [
        (
            "at the limits",
            *null_seller_attrs,
            1000,
            250,
            33_333,
            0.03,
            0.0075,
            False,
            False,
        ),
        ("gap", None, "Aoi", None, None, 2, 1, 64, 0.03125, 0.015625, True, False),
        ("no deliveries", *null_seller_attrs, 5, 5, 0, None, None, False, False),
    ]


def test_weekly_flags_number_only_tracked_mondays(run):
    history = [
        *weekly_snapshot_rows("7", "X_."),
        snapshot_row("7", monday(0), 50),
        snapshot_row("7", monday(2) + timedelta(1), 50),
    ]
    assert run("weekly_breach_flags", {LOADED_HISTORY: history}) == [
        ("7", monday(1), 1, 1000, 0.05, 0.0, True, False),
        ("7", monday(3), 2, 1000, 0.0, 0.0, False, False),
    ]


def test_breach_episodes(run):
    assert run("breach_episodes") == [
        ("backAP", DEFECTIVE, monday(19), monday(23), 5, 0.05, 0, monday(24)),
        ("backAP", DEFECTIVE, monday(26), monday(26), 1, 0.05, 2, None),
        ("better", DEFECTIVE, monday(24), monday(25), 2, 0.05, 0, monday(26)),
        ("gap", DEFECTIVE, monday(22), monday(26), 4, 0.05, 0, None),
        ("gone", DEFECTIVE, monday(25), monday(25), 1, 0.05, 0, None),
        ("over", APPEARANCE, monday(26), monday(26), 1, 0.05, 6, None),
        ("over", DEFECTIVE, monday(20), monday(26), 7, 0.05, 0, None),
    ]


def test_latest_breach_streaks(run):
    rows = run("latest_breach_streaks")
    assert [row for row in rows if row[2]] == [
        ("backAP", DEFECTIVE, THIS_WEEK, 1, 1),
        ("better", DEFECTIVE, monday(25), 2, 0),
        ("gap", DEFECTIVE, THIS_WEEK, 4, 4),
        ("over", APPEARANCE, THIS_WEEK, 1, 1),
        ("over", DEFECTIVE, THIS_WEEK, 7, 7),
    ]
    assert [row[2:] for row in rows if not row[2]] == [(None, 0, 0)] * 5


def test_escalation_priority_queue(run):
    extra_history = weekly_snapshot_rows(
        "both", "_" * 24 + "XX", "." * 25 + "X"
    ) + weekly_snapshot_rows("waiting", "_" * 23 + "XXX")
    assert run(
        "escalation_priority_queue",
        {LOADED_HISTORY: ESCALATION_HISTORY + extra_history},
    ) == [
        ("backAP", 3, FIRST, 1, 1, 0.05, 0.0),
        ("both", 2, FIRST, 2, 2, 0.05, 0.05),
        ("gap", 1, LAST, 1, 4, 0.05, 0.0),
        ("waiting", 4, NO_ACTION, 1, 3, 0.05, 0.0),
    ]


def test_late_arriving_snapshot_restates_mondays_before_load_time(run):
    history = [
        snapshot_row("7", monday(1), 50, loaded_at=utc_midnight(monday(3))),
        *weekly_snapshot_rows("7", "_XXX"),
    ]
    assert run("late_snapshot_restatement", {LOADED_HISTORY: history}) == [
        (monday(1), "7", NO_ACTION, FIRST),
        (monday(2), "7", FIRST, NO_ACTION),
    ]


def test_report_week_over_week(run):
    assert run("report_week_over_week") == [
        ("backAP", 0, 1, "entered"),
        ("better", 2, 0, "recovered"),
        ("gap", 3, 4, "stayed"),
        ("gone", 1, None, "no_snapshot"),
    ]
    assert ("over", 5, 6, "over_cap") in run(
        "report_week_over_week", run_date=monday(25)
    )


def test_over_cap_sellers(run):
    assert run("over_cap_sellers") == [("over", 7, 1, 1000, monday(25), FIRST)]


def test_streak_gap_audit(run):
    assert run("streak_gap_audit") == [
        ("gap", monday(25), NO_ACTION, FIRST),
        ("gap", monday(26), LAST, NO_ACTION),
    ]


def test_midweek_breaches(run):
    issues_by_day = {2: 60, 6: 70, 9: 80, 15: 90}
    history = [
        *weekly_snapshot_rows("7", ".X"),
        *[
            snapshot_row("7", monday(1) + timedelta(day), n)
            for day, n in issues_by_day.items()
        ],
    ]
    assert run("midweek_breaches", {LOADED_HISTORY: history}) == [
        ("7", monday(1), DEFECTIVE, "clean", 2, date(2025, 3, 12), 0.07),
        ("7", monday(3), DEFECTIVE, "missing", 1, date(2025, 3, 25), 0.09),
    ]


def test_threshold_sensitivity(run):
    # A seller with four issues and a rate of exactly 4% breaches only thresholds below 4%, and only when min_issues is 2.
    rows = run(
        "threshold_sensitivity",
        {
            LOADED_HISTORY: [
                *ESCALATION_HISTORY,
                snapshot_row("small", THIS_WEEK, 4, 0, 100),
            ]
        },
    )
    assert len(rows) == 18
    for min_issues, threshold, _, *counts in rows:
        assert counts == [
            7 if min_issues == 2 and threshold < Decimal("0.04") else 6,
            3,
            2,
            2,
        ]


def test_owner_scorecard(run):
    assert run("owner_scorecard") == [
        ("Aoi", 2, 2, 1, 0, 1, 0),
        (None, 3, 1, 0, 1, 0, 0),
    ]


def test_escalation_funnel(run):
    assert run("escalation_funnel") == [
        (APPEARANCE, monday(26), 1, 0, 0, 0, 1),
        (DEFECTIVE, monday(19), 1, 1, 1, 0, 0),
        (DEFECTIVE, monday(20), 1, 1, 1, 1, 1),
        (DEFECTIVE, monday(22), 1, 1, 0, 0, 1),
        (DEFECTIVE, monday(24), 1, 0, 0, 0, 0),
        (DEFECTIVE, monday(25), 1, 0, 0, 0, 1),
        (DEFECTIVE, monday(26), 1, 0, 0, 0, 1),
    ]


def test_recovery_curve_censors_open_episode_in_its_last_week(run):
    defective_curve = [
        (4, 0, 1.0),
        (4, 1, 0.75),
        (3, 0, 0.75),
        (2, 0, 0.75),
        (2, 1, 0.375),
        (1, 0, 0.375),
        (0, 0, 0.375),
    ]
    expected = [
        (None, APPEARANCE, 1, 0, 0, 1.0),
        *[(None, DEFECTIVE, week, *row) for week, row in enumerate(defective_curve, 1)],
    ]
    assert run("breach_recovery_curve") == [
        (*row[:-1], pytest.approx(row[-1])) for row in expected
    ]


@pytest.mark.parametrize(
    ("horizon", "from_clean", "from_first_week"),
    [(3, 0, 0), (4, 0, 3 / 4), (5, 1 / 4, 3 / 4)],
)
def test_suspension_probability_within_horizon(
    run, horizon, from_clean, from_first_week
):
    # Transition probabilities: 1/3 from clean to breaching, 1/4 from week 2 to clean. From any other week, the streak grows.
    assert run("ladder_suspension_odds", horizon_weeks=horizon) == [
        ("backAP", 1, 0, pytest.approx(from_first_week)),
        ("better", 0, 0, pytest.approx(from_clean)),
        ("calm", 0, 0, pytest.approx(from_clean)),
        ("gap", 4, 0, 1.0),
    ]


def test_rollup_computes_rates_as_ratios_of_sums(run):
    history = [
        snapshot_row("1", THIS_WEEK, 10, 0, 100),
        snapshot_row("2", THIS_WEEK, 0, 3, 300),
    ]
    history += [snapshot_row("1", THIS_WEEK, 2, 0, 0, market="FR")]
    sellers = [{"seller_id": "1", "market": "JP", "seller_tiering": "Gold"}]
    assert [
        row[1:]
        for row in run(
            "market_rate_rollup", {LOADED_HISTORY: history, SELLERS: sellers}
        )
    ] == [
        (0, None, None, None, 3, 400, 0.03, 0.0075),
        (1, "FR", None, None, 1, 0, None, None),
        (1, "JP", None, None, 2, 400, 0.025, 0.0075),
        (2, "FR", None, None, 1, 0, None, None),
        (2, "JP", "Gold", None, 1, 100, 0.1, 0.0),
        (2, "JP", None, None, 1, 300, 0.0, 0.01),
        (3, "FR", None, None, 1, 0, None, None),
        (3, "JP", "Gold", None, 1, 100, 0.1, 0.0),
        (3, "JP", None, None, 1, 300, 0.0, 0.01),
    ]


def test_top_contributor_share_is_relative_to_total_issues(run):
    history = [snapshot_row(f"{n:02d}", THIS_WEEK, 2) for n in range(21)] + [
        snapshot_row("most", THIS_WEEK, 58)
    ]
    assert [
        row[2:] for row in run("top_issue_contributors", {LOADED_HISTORY: history})
    ] == [
        (DEFECTIVE, 1, "most", 58, 1000, 0.58),
        *[(DEFECTIVE, n + 2, f"{n:02d}", 2, 1000, 0.02) for n in range(19)],
    ]


def test_snapshot_calendar(run):
    seller_days = [("7", 8), ("7", 9), ("7", 10), (" 7", 10), ("8", 10)]
    assert run(
        "snapshot_calendar",
        {
            LOADED_HISTORY: [
                snapshot_row(seller_id, date(2025, 3, day))
                for seller_id, day in seller_days
            ]
        },
    ) == [
        (
            date(2025, 3, 8),
            date(2025, 3, 3),
            "2025-02-24 to 2025-03-02",
            "Week 0",
            1,
            0,
        ),
        (
            date(2025, 3, 9),
            date(2025, 3, 10),
            "2025-03-03 to 2025-03-09",
            "Week 1",
            1,
            2,
        ),
        (
            date(2025, 3, 10),
            date(2025, 3, 10),
            "2025-03-03 to 2025-03-09",
            "Week 1",
            2,
            2,
        ),
    ]


def test_recipient_validation(run):
    contacts = [
        {"seller_id": " 7", "email": "\u3000É@x.y,,a@b.,a@b.c;d@e.f"},
        {"seller_id": "8", "email": ""},
    ]
    assert run("recipient_validation", {CONTACTS: contacts}) == [
        ("7", 0, "É@x.y", True),
        ("7", 1, "", False),
        ("7", 2, "a@b.", False),
        ("7", 3, "a@b.c;d@e.f", False),
    ]


def test_seller_id_collisions(run):
    history = [
        snapshot_row(seller_id, THIS_WEEK)
        for seller_id in ("12", " 12", "012AP", "12.0", "12ap", "12e0", "AP", "")
    ]
    assert run("seller_id_collisions", {LOADED_HISTORY: history}) == [
        ("012AP", "012", "12", 3),
        ("12", "12", "12", 3),
        ("12.0", "12.0", "12", 3),
    ]


def test_duplicate_sends_are_detected_per_local_week(run):
    tracking = [
        message("original", sent_at=after(hours=-9)),
        message("again", " 7", sent_at=after(hours=-9, seconds=90.9)),
        message("on Sunday", sent_at=after(hours=-9, seconds=-1)),
        message("other case", email="A@shop.example"),
    ]
    assert run("duplicate_sends", {TRACKING: tracking}) == [
        ("again", "7", FIRST, THIS_WEEK, "original", 90)
    ]


def test_ledger_consistency(run):
    tables = {
        TRACKING: [
            message("a", email="a@shop.example, a@shop.example,bad,b@shop.example")
        ],
        FIRST_LOG: [notice(2), notice(3, email=" b@shop.example"), notice(4, "07")],
    }
    assert run("ledger_consistency", tables) == [
        ("07", FIRST, THIS_WEEK, "a@shop.example", 0, 1),
        ("7", FIRST, THIS_WEEK, "a@shop.example", 2, 1),
    ]


def test_notice_reconciliation(run):
    history = [
        snapshot_row(seller_id, THIS_WEEK, 50) for seller_id in ("7", "7AP", "8")
    ]
    assert run(
        "notice_reconciliation",
        {LOADED_HISTORY: history, TRACKING: [message("a"), message("b", "08")]},
    ) == [
        (THIS_WEEK, "08", FIRST, 0, 1, "not_due"),
        (THIS_WEEK, "7", FIRST, 2, 1, "matched"),
        (THIS_WEEK, "8", FIRST, 1, 0, "not_sent"),
    ]


def test_relapse_after_suspension(run):
    assert run("relapse_after_suspension") == [("backAP", monday(23), monday(26), 1, 1)]


def test_due_process_requires_strictly_earlier_warnings(run):
    earlier_ts = after(days=-20)
    later_ts = after(days=-10)
    tables = {
        FIRST_LOG: [
            notice(1, "01", sent_at=earlier_ts),
            notice(2, "2", sent_at=later_ts),
            notice(3, "3", sent_at=later_ts),
        ],
        LAST_LOG: [
            notice(1, "1.0", sent_at=later_ts),
            notice(2, "2", sent_at=later_ts),
            notice(3, "4"),
        ],
        SUSPENSION_LOG: [
            notice(log_row, seller_id)
            for log_row, seller_id in enumerate(["1", "2", "3", "4", " "], 1)
        ],
    }
    assert run("suspension_due_process", tables) == [
        (1, "1", earlier_ts, later_ts, "complete"),
        (2, "2", None, later_ts, "no_first_warning"),
        (3, "3", later_ts, None, "no_last_warning"),
        (4, "4", None, None, "no_warning"),
        (5, " ", None, None, "unknown"),
    ]


def test_unreachable_sellers(run):
    addresses = [("over", "bad"), ("over", ""), ("gap", None)]
    addresses += [("back", "a@x.y"), ("better ", "bad,a@x.y"), ("gone", "a@x.y")]
    assert run(
        "unreachable_sellers",
        {
            CONTACTS: [
                {"seller_id": seller_id, "email": email}
                for seller_id, email in addresses
            ]
        },
    ) == [
        ("backAP", "no_contact", 4, monday(26)),
        ("gap", "no_email", 2, monday(26)),
        ("over", "invalid_address", 3, monday(24)),
    ]


def test_reinstatement_review(run):
    eligibility_cutoff = DEFAULT_RUN_AT - timedelta(days=32)
    sent_at_by_seller = {
        "1": eligibility_cutoff,
        "2": eligibility_cutoff + timedelta(seconds=1),
        "3": eligibility_cutoff,
        "4": eligibility_cutoff,
    }
    # Suspension starts at midnight Tokyo time on the Monday of the seller's only snapshot, so that snapshot is not post-suspension.
    sent_at_by_seller["5"] = utc_midnight(monday(20)) - timedelta(hours=57)
    log = [
        notice(log_row, seller_id, sent_at=sent_at)
        for log_row, (seller_id, sent_at) in enumerate(sent_at_by_seller.items())
    ]
    log += [
        notice(8, " 1", sent_at=eligibility_cutoff - timedelta(90)),
        notice(9, "1", sent_at=DEFAULT_RUN_AT + timedelta(1)),
    ]
    history = [
        snapshot_row("1AP", monday(27), 50),
        snapshot_row("1AP", monday(28), 30),
        snapshot_row("1", monday(29), 50),
    ]
    history += [
        snapshot_row("3", monday(27), 0, 8),
        snapshot_row("4", monday(27), 0, 0, 0),
        snapshot_row("5", monday(20)),
    ]
    rows = run("reinstatement_review", {SUSPENSION_LOG: log, LOADED_HISTORY: history})
    assert rows[0][:3] == ("1", eligibility_cutoff + timedelta(2), DEFAULT_RUN_AT)
    assert [row[3:] for row in rows] == [
        (monday(28), 0.03, 0.0, "eligible"),
        (None, None, None, "too_soon"),
        (monday(27), 0.0, 0.008, "still_breaching"),
        (monday(27), 0.0, 0.0, "no_evidence"),
        (None, None, None, "no_evidence"),
    ]


def test_message_history(run):
    tracking = [
        message("b", " 7", opened="yes", view_count=None),
        message("c", sent_at=None),
        message("d", "007"),
    ]
    tracking += [message("a", opened="Yes", opened_at=after(hours=15), view_count=2)]
    assert [
        row[:3] + row[5:]
        for row in run(
            "message_history",
            {TRACKING: tracking, REQUESTS: [history_lookup_request(1, "7 ")]},
        )
    ] == [
        ("a", "7", 1, "2025/09/01 09:00:00", "2025/09/02 00:00:00", True, 2),
        ("b", "7", 2, "2025/09/01 09:00:00", "Not opened", False, 0),
        ("c", "7", 3, "", "Not opened", False, 0),
    ]


def test_notice_history_filters_by_seller_id(run):
    tables = {
        FIRST_LOG: [
            notice(9, defective_rate=0.00125, resolution_status=""),
            notice(3, "07"),
        ],
        SUSPENSION_LOG: [
            notice(
                2, appearance_rate=0.01005, responded_at=after(days=1), notes="called"
            )
        ],
    }
    formatted_sent_at = "2025/09/01 09:00:00"
    assert run("notice_history", tables, seller_ids=[" 7", "7", ""]) == [
        (
            "First Warning",
            9,
            "7",
            1,
            "0.13%",
            "0.00%",
            formatted_sent_at,
            "No response",
            "Pending",
            "No notes",
        ),
        (
            "Suspension",
            2,
            "7",
            2,
            "0.00%",
            "1.00%",
            formatted_sent_at,
            "2025/09/02 09:00:00",
            "Pending",
            "called",
        ),
    ]


def test_consolidation_flags_first_row_per_seller_and_log(run):
    tables = {
        FIRST_LOG: [
            notice(5, response_received="Yes"),
            notice(3, "007"),
            notice(2, " "),
        ],
        LAST_LOG: [notice(5)],
    }
    assert [
        (*row[:2], row[13], row[16]) for row in run("notice_log_consolidation", tables)
    ] == [
        (FIRST, 2, False, False),
        (FIRST, 3, False, True),
        (FIRST, 5, True, False),
        (LAST, 5, False, True),
    ]


def test_engagement_by_notice_type(run):
    tracking = [
        message("a", opened="Yes", view_count=3),
        message("b", opened="yes", view_count=9),
    ]
    tracking += [message("c", email_type=LAST), message("d", email_type="Reminder")]
    expected = [(FIRST, 2, 1, 3, 0.5), (LAST, 1, 0, 0, 0.0), (SUSPEND, 0, 0, 0, None)]
    assert run("notice_type_engagement", {TRACKING: tracking}) == expected


def test_engagement_trend_applies_hits_based_on_stored_opened_flag(run):
    opened_flags = {
        "adds": "Yes",
        "restarts": "No",
        "stays shut": "yes",
        "hit early": "No",
    }
    tables = {
        TRACKING: [
            message(tracking_id, opened=flag, view_count=10)
            for tracking_id, flag in opened_flags.items()
        ],
        REQUESTS: [
            hit(n, tracking_id, after(seconds=-(tracking_id == "hit early")))
            for n, tracking_id in enumerate([*opened_flags] * 2)
        ],
    }
    assert run("weekly_engagement_trend", tables) == [
        (THIS_WEEK, FIRST, 4, 2, 14, 0.5),
        (THIS_WEEK, LAST, 0, 0, 0, None),
        (THIS_WEEK, SUSPEND, 0, 0, 0, None),
    ]


def test_timeline_orders_link_updates_before_staff_updates_and_keeps_zero_length_intervals(
    run,
):
    first_update_at = after(hours=1)
    second_update_at = after(hours=2)
    tables = {
        FIRST_LOG: [notice(2)],
        REQUESTS: [
            response_update_request(8, first_update_at, status="Pending"),
            response_update_request(9, second_update_at),
            response_update_request(7, after(seconds=-1)),
        ],
        MANUAL_UPDATES: [
            staff_update_row(1, first_update_at, " Pending"),
            staff_update_row(2, second_update_at, "Pending"),
            staff_update_row(3, second_update_at, ""),
        ],
    }
    assert [row[2:] for row in run("resolution_status_timeline", tables)] == [
        (1, "Pending", 2, first_update_at, second_update_at),
        (2, "Resolved", 1, second_update_at, second_update_at),
        (3, "Pending", 1, second_update_at, None),
    ]


def test_deadlines_count_business_days_in_tokyo(run):
    def responded_notice(log_row: int, responded_at) -> dict:
        return notice(log_row, response_received="Yes", responded_at=responded_at)

    # SENT_AT is a Monday, 09:00 in Tokyo; Saturday begins there 4 days and 15 hours later.
    one_week_later = after(days=7)
    saturday_start = after(days=4, hours=15)
    tables = {
        FIRST_LOG: [
            *map(
                responded_notice,
                (1, 2, 3),
                (one_week_later, after(days=7, seconds=1), None),
            ),
            notice(4, sent_at=None),
        ],
        LAST_LOG: [
            notice(1, sent_at=saturday_start - timedelta(seconds=1)),
            notice(2, sent_at=saturday_start),
        ],
        SUSPENSION_LOG: [
            notice(1, sent_at=after(days=13)),
            notice(2, sent_at=after(days=13, seconds=-1)),
        ],
    }
    assert [row[2:] for row in run("response_deadline_watch", tables)] == [
        (one_week_later, "on_time"),
        (one_week_later, "late"),
        (one_week_later, "unknown"),
        (None, "unknown"),
        (after(days=8, hours=15, seconds=-1), "overdue"),
        (after(days=7, hours=15), "overdue"),
        (DEFAULT_RUN_AT, "waiting"),
        (after(days=14, seconds=-1), "overdue"),
    ]


def test_suspension_deadlines_format_dates_in_tokyo_time(run):
    log = [notice(1, sent_at=after(hours=15)), notice(2, sent_at=None)]
    assert run("suspension_deadlines", {SUSPENSION_LOG: log}) == [
        (1, "7", after(hours=63), after(hours=135), "2025年09月04日", "2025年09月07日"),
        (2, "7", None, None, "", ""),
    ]


def test_seller_case_overview(run):
    tables = {
        TRACKING: [
            message("a", opened="Yes", sent_at=after(days=3)),
            message("b", "07", email_type=SUSPEND),
        ],
        FIRST_LOG: [notice(1, response_received="Yes", resolution_status="Resolved")],
        LAST_LOG: [
            notice(
                1,
                " 7",
                sent_at=after(days=1),
                response_received="yes",
                resolution_status="Resolved",
            )
        ],
    }
    assert run("seller_case_overview", tables) == [
        ("07", 1, 0, 0, 0, 0, None, SENT_AT, None),
        ("7", 1, 1, 2, 1, 1, LAST, after(days=3), after(days=1)),
    ]


def test_verification_normalizes_numeric_ids_and_preserves_log_order(run, many_slices):
    long_id = "1234567890123456789012"
    tables = {
        FIRST_LOG: [
            notice(9, "7.0", sent_at=None),
            notice(4, "007", sent_at=after(days=9)),
            notice(5, long_id),
        ],
        SUSPENSION_LOG: [notice(2)],
        MANUAL_UPDATES: [
            staff_update_row(update_id, SENT_AT, "", seller_id=seller_id)
            for update_id, seller_id in enumerate(
                [" 7", "7", "7e0", "", long_id[:-1] + "3"]
            )
        ],
    }
    dates = ["2025/09/10 09:00:00", "Unknown date", "2025/09/01 09:00:00"]
    assert run("seller_verification", tables) == [
        (long_id[:-1] + "3", False, [], []),
        ("7", True, [FIRST, FIRST, SUSPEND], dates),
        ("7e0", False, [], []),
    ]
    assert run("seller_notice_choices", tables, seller_ids=["07"]) == [
        ("07", 1, FIRST, 4, dates[0]),
        ("07", 2, FIRST, 9, dates[1]),
        ("07", 3, SUSPEND, 2, dates[2]),
    ]


def test_warning_effectiveness_requires_baseline_and_follow_up_snapshots(run):
    def message_in_week(
        tracking_id: str, seller_id: str, week: int, opened: str
    ) -> dict:
        return message(
            tracking_id, seller_id, sent_at=utc_midnight(monday(week)), opened=opened
        )

    tracking = [
        message_in_week("a", "back", 20, "Yes"),
        message_in_week("b", "back", 20, "No"),
        message_in_week("c", "over", 20, "Yes"),
    ]
    tracking += [
        message_in_week("d", "gap", 21, "Yes"),
        message_in_week("e", "gone", 25, "yes"),
    ]
    assert run("warning_effectiveness", {TRACKING: tracking}) == [
        (FIRST, False, 1, 0, 0, None, None, None, None),
        (FIRST, True, 3, 2, 1, 0.05, 0.025, 0.0, 0.0),
    ]
