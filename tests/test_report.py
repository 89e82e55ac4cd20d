"""Tests for the weekly quality report against hand-computed expected results."""

from __future__ import annotations

import csv
from dataclasses import replace
from datetime import timedelta
from itertools import product
from pathlib import Path

import pytest

from shopwarden import Policy
from shopwarden.operators.report import quality_report
from shopwarden.operators.snapshots import build_snapshots_from_order_lines
from shopwarden.operators.streaks import compute_seller_status
from shopwarden.plans.escalation.this_week import (
    all_markets_escalation,
    weekly_quality_report,
)
from shopwarden.policy import DEFAULT_POLICY, NO_ACTION
from shopwarden.sources.schemas import CONTACTS, HISTORY, ORDER_LINES, REPORT, SELLERS
from shopwarden.sources.tables import read_table
from tests.builders import (
    FIRST,
    LAST,
    START_DATE,
    SUSPEND,
    monday,
    weekly_snapshot_rows,
    snapshot_row,
)
from tests.support import make_df, collect_by_key, tuples, write_tables

STREAK_COLUMNS = ("consecutive_defective_weeks", "consecutive_appearance_weeks")
LABEL_COLUMNS = ("defective_30d_label", "appearance_issue_label")


def build_report(
    spark, history, run_date, sellers=(), contacts=(), policy=DEFAULT_POLICY
):
    input_dfs = (
        make_df(spark, HISTORY, history),
        make_df(spark, SELLERS, sellers),
        make_df(spark, CONTACTS, contacts),
    )
    return quality_report(*input_dfs, run_date, policy)


def test_escalation_action_follows_breach_streaks(spark):
    cases = {
        "new breach": (".....X", "......", (1, 0, "Critical", "", FIRST)),
        "silent week 2": ("....XX", "......", (2, 0, "Critical", "", NO_ACTION)),
        "silent week 3": ("......", "...XXX", (0, 3, "", "Critical", NO_ACTION)),
        "week 4": ("..XXXX", "......", (4, 0, "Critical", "", LAST)),
        "week 5 beats week 4": (
            ".XXXXX",
            "..XXXX",
            (5, 4, "Critical", "Critical", SUSPEND),
        ),
        "a clean week resets": ("XXXX.X", "......", (1, 0, "Critical", "", FIRST)),
        "a missing week does not": (".XX_XX", "......", (4, 0, "Critical", "", LAST)),
        "the shorter streak can be the severer": (
            "...XXX",
            ".....X",
            (3, 1, "Critical", "Critical", FIRST),
        ),
        "historical": ("XX....", ".....X", (0, 1, "Historical", "Critical", FIRST)),
        "past suspension": ("XXXXXX", ".XXXXX", None),
        "recovered": ("XXXXX.", "......", None),
        "no snapshot this week": ("..XXX_", "......", None),
        "later weeks are ignored": (
            ".....XXX",
            "......XX",
            (1, 0, "Critical", "", FIRST),
        ),
    }
    history = [
        row
        for name, (defective, appearance, _) in cases.items()
        for row in weekly_snapshot_rows(name, defective, appearance)
    ]
    report_df = build_report(spark, history, monday(6))
    expected = {name: outcome for name, (_, _, outcome) in cases.items() if outcome}
    assert (
        collect_by_key(
            report_df,
            "seller_id",
            *STREAK_COLUMNS,
            *LABEL_COLUMNS,
            "final_email_action",
        )
        == expected
    )
    assert set(tuples(report_df, "time_period", "week_number")) == {
        ("2025-04-07 to 2025-04-13", "Week 6")
    }
    assert [(field.name, field.dataType) for field in report_df.schema] == [
        (f.name, f.dataType) for f in REPORT.schema
    ]


def test_streaks_for_all_seven_week_patterns(spark):
    patterns = ["".join(weeks) for weeks in product("X._", repeat=7)]
    history_df = make_df(
        spark,
        HISTORY,
        [row for pattern in patterns for row in weekly_snapshot_rows(pattern, pattern)],
    )
    observed_weeks = {
        pattern: pattern.replace("_", "")
        for pattern in patterns
        if not pattern.endswith("_")
    }
    expected = {
        pattern: (len(weeks) - len(weeks.rstrip("X")), "X" in weeks)
        for pattern, weeks in observed_weeks.items()
    }
    status_df = compute_seller_status(history_df, monday(7), DEFAULT_POLICY)
    assert (
        collect_by_key(status_df, "seller_id", "defective_streak", "ever_defective")
        == expected
    )


def test_thresholds_are_exclusive_and_apply_to_rate_rounded_to_six_decimals(spark):
    cases = {
        (1, 0, 2): None,
        (3, 0, 100): None,
        (300004, 0, 10_000_000): None,
        (300005, 0, 10_000_000): ("Alerting", ""),
        (4, 0, 100): ("Alerting", ""),
        (5, 0, 100): ("Critical", ""),
        (5, 5, 0): None,
        (0, 3, 400): None,
        (0, 2, 200): ("", "Alerting"),
        (0, 3, 200): ("", "Critical"),
    }
    report_df = build_report(
        spark,
        [snapshot_row(str(counts), START_DATE, *counts) for counts in cases],
        START_DATE,
    )
    assert collect_by_key(report_df, "seller_id", *LABEL_COLUMNS) == {
        str(counts): labels for counts, labels in cases.items() if labels
    }


def test_aggregates_only_monday_snapshots_for_policy_market(spark):
    history = [
        snapshot_row(" 7", START_DATE, 1, None, 10),
        snapshot_row("7\t", START_DATE, 1, None, 10),
        snapshot_row("7", START_DATE + timedelta(1), 9, 9, 9),
        snapshot_row("7", START_DATE, 9, 9, 9, market="jp"),
        snapshot_row(None, START_DATE, 9, 9, 9),
    ]
    report_df = build_report(spark, history, START_DATE + timedelta(5))
    assert tuples(
        report_df,
        "seller_id",
        "nb_defective_30d",
        "defective_rate_30d",
        "nb_appearance_issue_30d",
    ) == [("7", 2, 0.1, 0)]


def test_run_before_tracking_start_scores_only_report_monday(spark):
    report_df = build_report(
        spark, [snapshot_row("7", monday(week), 50) for week in (-1, 0)], monday(0)
    )
    assert tuples(report_df, STREAK_COLUMNS[0], "week_number") == [(1, "Week 0")]


def test_contacts_join_fans_out_and_sellers_are_deduplicated(spark):
    sellers = [
        {
            "seller_id": "12AP",
            "market": "JP",
            "seller_name": None,
            "seller_tiering": "Bronze",
        },
        {
            "seller_id": "12AP ",
            "market": "JP",
            "seller_name": "b",
            "seller_tiering": "Gold",
        },
        {
            "seller_id": "12AP",
            "market": "JP",
            "seller_name": "c",
            "seller_tiering": "Bronze",
        },
        {"seller_id": "12AP", "market": "FR", "seller_name": "a"},
    ]
    contact_seller_ids = ["12AP", " 12AP", "13"]
    contacts = [
        {"seller_id": seller_id, "email": f"{n}@shop.example"}
        for n, seller_id in enumerate(contact_seller_ids)
    ]
    report_df = build_report(
        spark,
        weekly_snapshot_rows("12AP", "X") + weekly_snapshot_rows("13AP", "X"),
        START_DATE,
        sellers,
        contacts,
    )
    assert tuples(report_df, "seller_id", "seller_name", "seller_tiering", "email") == [
        ("12", "b", "Gold", "0@shop.example"),
        ("12", "b", "Gold", "1@shop.example"),
        ("13", None, None, None),
    ]


def test_report_applies_custom_policy(spark):
    lenient_thresholds = replace(DEFAULT_POLICY.appearance, limit=0.1, critical=0.2)
    policy = Policy(
        "FR",
        monday(2),
        appearance=lenient_thresholds,
        last_warning_week=2,
        suspension_week=3,
    )
    report_df = build_report(
        spark,
        weekly_snapshot_rows("7", "XXX", "XXX", market="FR")
        + weekly_snapshot_rows("8", "..X"),
        monday(3),
        policy=policy,
    )
    assert tuples(
        report_df, "seller_id", *STREAK_COLUMNS, "final_email_action", "week_number"
    ) == [("7", 2, 0, LAST, "Week 2")]


def test_policy_rejects_out_of_order_escalation_weeks():
    with pytest.raises(ValueError, match="ladder"):
        Policy(last_warning_week=5)


def test_report_rejects_all_markets_policy(spark):
    with pytest.raises(ValueError, match="one market"):
        build_report(spark, [], START_DATE, policy=DEFAULT_POLICY.for_all_markets())


def test_rerun_overwrites_only_its_report_date(spark, tmp_path):
    def publish_report(name: str, history: list, week: int) -> list:
        data_dir = write_tables(
            tmp_path / name, {HISTORY: history, SELLERS: [], CONTACTS: []}
        )
        weekly_quality_report(
            spark,
            data_dir,
            run_date=monday(week) - timedelta(1),
            output_dir=tmp_path / "out",
        )
        return tuples(
            read_table(spark, tmp_path / "out", REPORT), "date_kpi", "seller_id"
        )

    publish_report("first", weekly_snapshot_rows("7", "XX"), week=1)
    assert publish_report("second", weekly_snapshot_rows("7", "XX"), week=2) == [
        (monday(1), "7"),
        (monday(2), "7"),
    ]
    assert publish_report("corrected", weekly_snapshot_rows("8", "XX"), week=2) == [
        (monday(1), "7"),
        (monday(2), "8"),
    ]
    assert publish_report("all clean", weekly_snapshot_rows("8", ".."), week=2) == [
        (monday(1), "7")
    ]


def test_export_is_sorted_by_descending_urgency(spark, tmp_path):
    history = [
        *weekly_snapshot_rows("suspension", "XXXXX"),
        *weekly_snapshot_rows("last warning", ".XXXX"),
        *weekly_snapshot_rows("first warning, both, longer", "..XXX", "....X"),
        *weekly_snapshot_rows("first warning, both", "....X", "....X"),
        snapshot_row("first warning, high rate", monday(5), 90),
        snapshot_row("first warning, other rate decides", monday(5), 50, 1),
        *weekly_snapshot_rows("first warning", "....X"),
        *weekly_snapshot_rows("no action", "..XXX", "..XXX"),
    ]
    data_dir = write_tables(
        tmp_path / "data", {HISTORY: reversed(history), SELLERS: [], CONTACTS: []}
    )
    weekly_quality_report(
        spark, data_dir, run_date=monday(5), output_dir=tmp_path / "out"
    )
    (export_path,) = Path(tmp_path, "out").rglob("*.csv")
    header, *rows = csv.reader(export_path.read_text(encoding="utf-8").splitlines())
    assert header == REPORT.columns
    assert [row[2] for row in rows] == list(
        dict.fromkeys(row["seller_id"] for row in history)
    )


def test_escalation_output_is_partitioned_by_market(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        {
            HISTORY: weekly_snapshot_rows("7", "XX")
            + weekly_snapshot_rows("7", ".X", market="jp")
        },
    )
    all_markets_escalation(
        spark, data_dir, run_date=monday(2), output_dir=tmp_path / "out"
    )
    (partition_dir,) = Path(tmp_path, "out").rglob("market=jp")
    assert tuples(
        spark.read.parquet(str(partition_dir)), "defective_streak", "final_action"
    ) == [(1, FIRST)]


def test_monday_snapshots_aggregate_order_lines_from_previous_30_days(spark):
    delivery_dates = [START_DATE + timedelta(offset) for offset in range(15)]
    base_line = {"market": "JP", "seller_id": "7", "defective_issues": 1}
    order_lines = [
        {**base_line, "delivered_on": day, "units": 2**n}
        for n, day in enumerate(delivery_dates)
    ]
    order_lines += [
        {**base_line, "units": 5},
        {**base_line, "seller_id": None, "delivered_on": START_DATE},
    ]
    expected = []
    for week in range(2, 8):
        units_in_window = [
            2**n
            for n, day in enumerate(delivery_dates)
            if 1 <= (monday(week) - day).days <= 30
        ]
        expected.append(
            (monday(week), "JP", "7", len(units_in_window), 0, sum(units_in_window))
        )
    snapshots_df = build_snapshots_from_order_lines(
        make_df(spark, ORDER_LINES, order_lines)
    )
    assert snapshots_df.columns == HISTORY.columns
    assert tuples(snapshots_df) == expected
