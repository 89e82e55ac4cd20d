from __future__ import annotations

from datetime import date

import pytest

from shopwarden import cli
from shopwarden.sources.schemas import CONTACTS, HISTORY, REPORT, SELLERS
from shopwarden.sources.tables import read_table
from tests.builders import FIRST_LOG, monday, notice, weekly_snapshot_rows
from tests.support import tuples, write_tables

SETTINGS_TOML = """
[policy]
start_date = 2025-03-17
appearance = { limit = 0.1, critical = 0.2 }

[desk]
sender_name = "Shop Care"
"""


def test_settings_override_only_specified_keys(tmp_path):
    (tmp_path / "rules.toml").write_text(SETTINGS_TOML)
    policy, desk = cli.load_settings(tmp_path / "rules.toml").values()
    assert (policy.start_date, policy.appearance.limit, policy.defective.limit) == (
        date(2025, 3, 17),
        0.1,
        0.03,
    )
    assert (desk.sender_name, desk.time_zone) == ("Shop Care", "Asia/Tokyo")


def test_rejects_unknown_settings_section(tmp_path):
    (tmp_path / "rules.toml").write_text("[polcy]")
    with pytest.raises(ValueError, match="polcy"):
        cli.load_settings(tmp_path / "rules.toml")


def test_runs_job_with_options_and_settings(spark, tmp_path):
    data = write_tables(
        tmp_path / "data",
        {
            HISTORY: weekly_snapshot_rows("7", "XXX", "XXX", market="FR"),
            SELLERS: [],
            CONTACTS: [],
        },
    )
    (tmp_path / "rules.toml").write_text(SETTINGS_TOML)
    path_args = [
        f"--settings={tmp_path}/rules.toml",
        f"--output-dir={tmp_path}/out",
        f"--save={tmp_path}/result",
    ]
    cli.main(
        [
            "weekly_quality_report",
            data,
            "--run-date",
            "2025-03-26",
            "--market",
            "FR",
            *path_args,
        ]
    )
    result_df = spark.read.parquet(f"{tmp_path}/result")
    streaks = tuples(
        result_df,
        "date_kpi",
        "consecutive_defective_weeks",
        "consecutive_appearance_weeks",
    )
    assert streaks == [(monday(3), 2, 0)]
    assert tuples(read_table(spark, tmp_path / "out", REPORT)) == tuples(result_df)


def test_looks_up_seller_ids_without_request_table(spark, tmp_path):
    data = write_tables(tmp_path / "data", {FIRST_LOG: [notice(2)]})
    cli.main(
        [
            "seller_verification",
            data,
            f"--save={tmp_path}/result",
            "--seller-ids",
            "007",
            "8",
        ]
    )
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert tuples(result_df, "seller_id", "seller_exists") == [
        ("007", True),
        ("8", False),
    ]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert cli.jobs().keys() <= set(capsys.readouterr().out.split())


def test_dispatch_requires_run_at(capsys):
    with pytest.raises(SystemExit):
        cli.main(["weekly_run_end_to_end", "some folder"])
    assert "required: --run-at" in capsys.readouterr().err
