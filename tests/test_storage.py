"""Tests for schema-validated reads and idempotent, fault-tolerant writes."""

from __future__ import annotations

import json
from datetime import timedelta
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from shopwarden import Policy
from shopwarden.plans.dispatch.sheets import dispatch_routing, read_sheet
from shopwarden.plans.escalation.replays import escalation_backfill
from shopwarden.plans.escalation.series import (
    incremental_streak_upsert,
    weekly_breach_flags,
)
from shopwarden.plans.escalation.this_week import weekly_quality_report
from shopwarden.plans.inputs.checks import input_validation
from shopwarden.plans.inputs.loading import (
    HISTORY_QUARANTINE,
    history_partitioned_load,
    history_reload,
    load_history,
    reload_history_date,
    seller_directory,
)
from shopwarden.session import run_in_parallel, resolve_output_folder, get_shared_folder
from shopwarden.sources.keyed import TOMBSTONE_COLUMN, KeyedTable, LookupKeys
from shopwarden.sources.report_csv import read_report_csv, write_report_csv
from shopwarden.sources.schemas import (
    CONTACTS,
    HISTORY,
    LOADED_HISTORY,
    LONG,
    REPORT,
    SELLERS,
    STRING,
    Table,
    build_schema,
)
from shopwarden.sources.sinks import append_new_rows, publish, overwrite_date_partitions
from shopwarden.sources.tables import (
    SchemaMismatchError,
    read_logs,
    read_output,
    read_table,
)
from tests.builders import (
    LAST,
    LAST_LOG,
    START_DATE,
    monday,
    notice,
    weekly_snapshot_rows,
    snapshot_row,
)
from tests.support import (
    columns,
    make_df,
    collect_by_key,
    collect_records,
    tuples,
    write_tables,
)


def make_failing_df(df):
    """Return a DataFrame with the same schema that raises on evaluation, to simulate an interrupted write."""
    return df.filter(F.raise_error(F.lit("stopped")).isNull())


def test_schema_validation_reports_all_mismatches(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {Table("contacts", build_schema(seller_id=LONG, mail=STRING)): []}
    )
    with pytest.raises(
        SchemaMismatchError,
        match="seller_id should be string but is bigint; email .* missing",
    ):
        read_table(spark, data_dir, CONTACTS)


def test_read_table_drops_extra_columns(spark, tmp_path):
    data_dir = write_tables(tmp_path, {CONTACTS.extended(phone=STRING): []})
    assert read_table(spark, data_dir, CONTACTS).columns == CONTACTS.columns


def test_missing_log_reads_as_empty_but_missing_folder_raises(spark, tmp_path):
    data_dir = write_tables(tmp_path, {LAST_LOG: [notice(2)]})
    assert tuples(read_logs(spark, data_dir), "email_type", "log_row") == [(LAST, 2)]
    with pytest.raises(FileNotFoundError):
        read_logs(spark, f"{data_dir}/misspelt")


def test_output_defaults_to_shared_folder(spark):
    first_dir = resolve_output_folder(spark)
    second_dir = resolve_output_folder(spark)
    assert first_dir != second_dir
    assert second_dir.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_shared_folder_is_required_except_in_local_mode():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    session.sparkContext.master = "local[2]"
    shared_dir = get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    publish(columns(spark, n=[1]), tmp_path, "numbers")
    with pytest.raises(Exception, match="stopped"):
        publish(make_failing_df(spark.range(2, 4).toDF("n")), tmp_path, "numbers")
    assert tuples(read_output(spark, tmp_path, "numbers")) == [(1,)]
    publish(columns(spark, n=[3]), tmp_path, "numbers")
    assert tuples(read_output(spark, tmp_path, "numbers")) == [(3,)]


def test_publish_commits_versions_when_success_markers_are_disabled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    for start in (1, 2):
        publish(session.range(start, start + 1), tmp_path, "numbers")
    assert tuples(read_output(session, tmp_path, "numbers")) == [(2,)]


def test_append_retry_does_not_commit_stale_temporary_files(spark, tmp_path):
    rows = [{"seller_id": "7", "email": "a@shop.example"}]
    stale_task_dir = Path(
        CONTACTS.path(tmp_path), "_temporary/0/task_202509150000_0001_m_000000"
    )
    write_tables(stale_task_dir, {CONTACTS: rows})
    append_new_rows(make_df(spark, CONTACTS, rows), tmp_path, CONTACTS, ["seller_id"])
    assert collect_records(read_table(spark, tmp_path, CONTACTS)) == rows


def test_date_partition_overwrite_is_atomic_and_deletes_no_files(spark, tmp_path):
    def overwrite_and_read(df):
        overwrite_date_partitions(df, tmp_path, "numbers", covers=lambda day: True)
        return tuples(read_output(spark, tmp_path, "numbers"), "date_kpi", "id")

    original_rows = overwrite_and_read(
        columns(spark, date_kpi=[monday(1), monday(2)], id=[1, 2])
    )
    original_files = set(tmp_path.rglob("*"))
    correction_df = spark.range(3, 4).withColumn("date_kpi", F.lit(monday(2)))
    with pytest.raises(Exception, match="stopped"):
        overwrite_and_read(make_failing_df(correction_df))
    assert (
        tuples(read_output(spark, tmp_path, "numbers"), "date_kpi", "id")
        == original_rows
    )
    assert overwrite_and_read(correction_df) == [(monday(2), 3)]
    assert original_files <= set(tmp_path.rglob("*"))


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        Table("state", build_schema(key=STRING, value=LONG)),
        ["key"],
        compact_after=3,
    )
    tombstone, expected = -1, {}
    changes = [
        {"a": 1, "b": 1},
        {"a": None, "c": 2},
        {"b": tombstone},
        {"b": 4, "c": tombstone},
    ]
    changes += [{"c": 5, "z": tombstone}, {"a": 6}, {"a": tombstone}]
    assert tuples(table.read()) == []
    for revision, change in enumerate(changes):
        updates_df = columns(spark, key=list(change), value=list(change.values()))
        table.upsert(
            updates_df.withColumn(TOMBSTONE_COLUMN, F.col("value") == tombstone),
            revision,
        )
        expected = {
            key: value
            for key, value in (expected | change).items()
            if value != tombstone
        }
        assert collect_by_key(table.read(), "key", "value") == expected
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        Table("state", build_schema(key=LONG, value=LONG)),
        ["key"],
        compact_after=2,
    )
    table.upsert(spark.range(100_000).selectExpr("id AS key", "id AS value"), 0)
    for revision, (key, value) in enumerate(
        [(1, 10), (2, None), (3, 30), (3, 31), (4, None), (4, 40)], start=1
    ):
        updates_df = spark.range(key, key + 1).select(
            F.col("id").alias("key"), F.lit(value).cast("long").alias("value")
        )
        table.upsert(
            updates_df.withColumn(TOMBSTONE_COLUMN, F.isnull("value")), revision
        )
    assert dict(tuples(table.rows_for(LookupKeys(spark.range(6).toDF("key"))))) == {
        0: 0,
        1: 10,
        3: 31,
        4: 40,
        5: 5,
    }
    assert (
        table.read().count() == 99_999
        and len(list(tmp_path.glob("state/snapshots/*"))) == 1
    )


def test_upsert_is_atomic_and_rejects_duplicate_revision(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        Table("state", build_schema(key=LONG, value=LONG)),
        ["key"],
    )
    updates_df = spark.range(1).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    table.upsert(updates_df, 0)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(make_failing_df(updates_df), 1)
    assert table.has_revision(0) and not table.has_revision(1)
    table.upsert(updates_df.withColumn("value", F.col("value") + 1), 1)
    with pytest.raises(ValueError, match="revision"):
        table.upsert(updates_df, 1)
    assert tuples(table.read()) == [(0, 1)]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [
        "".join(characters)
        for length in range(5)
        for characters in product('a ,"\\\n\r\0', repeat=length)
    ]
    texts += [
        "007",
        "null",
        "\\N",
        "#",
        "\t",
        "é😀",
        "\N{BYTE ORDER MARK}",
        "x" * 100_000,
        *texts[:20],
    ]
    rows = [texts[start : start + 20] for start in range(len(texts) - 20)] + [
        [""] * 20,
        REPORT.columns,
    ]
    report_df = columns(
        spark,
        **{name: [row[n] for row in rows] for n, name in enumerate(REPORT.columns)},
    )
    files = write_report_csv(report_df.repartition(3), str(tmp_path))
    assert sorted(
        row["cells"] for row in collect_records(read_report_csv(spark, files))
    ) == sorted(rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_edited_csv_is_parsed_by_column_position(spark, tmp_path, line_end):
    row_prefix = '2025-09-15,,7,"a,\n""b"""' + "," * 15
    lines = [
        "any,header",
        *[
            row_prefix + LAST + suffix
            for suffix in (",a@shop.example", "", ",", ",bad,extra")
        ],
    ]
    path = tmp_path / "edited.csv"
    path.write_bytes(line_end.join([*lines, ""]).encode())
    outcomes = collect_by_key(
        dispatch_routing(spark, str(tmp_path), sheet_csv=str(path)), "row_no", "outcome"
    )
    assert outcomes == {2: "sent", 3: "short_row", 4: "no_email", 5: "error"}
    cells = collect_by_key(
        read_sheet(spark, str(tmp_path), str(path)), "row_no", "cells"
    )[2]
    assert (cells[3], cells[19]) == ('a,\n"b"', "a@shop.example")


def test_load_preserves_all_rows_and_reload_overwrites_only_target_date(
    spark, tmp_path
):
    rows = [
        *weekly_snapshot_rows("7", "XX"),
        *weekly_snapshot_rows("8", "..", market="JP "),
        *weekly_snapshot_rows(None, ".."),
        *weekly_snapshot_rows("9", ".", market=""),
    ]
    data_dir = write_tables(
        tmp_path / "raw", {LOADED_HISTORY: [*rows, {**rows[0], "date_kpi": None}]}
    )
    output_dir = str(tmp_path / "out")

    def read_rows_and_quarantine_count():
        quarantine_count = read_output(spark, output_dir, HISTORY_QUARANTINE).count()
        return (
            tuples(
                read_table(spark, output_dir, LOADED_HISTORY),
                "date_kpi",
                "market",
                "seller_id",
            ),
            quarantine_count,
        )

    history_partitioned_load(
        spark, data_dir, reload_dates=[START_DATE], output_dir=output_dir
    )
    first_week = [(START_DATE, "JP", "7"), (START_DATE, "JP ", "8")]
    assert read_rows_and_quarantine_count() == (
        [*first_week, (monday(2), "JP", "7"), (monday(2), "JP ", "8")],
        4,
    )
    assert tuples(weekly_breach_flags(spark, output_dir)) == tuples(
        weekly_breach_flags(spark, data_dir)
    )

    correction_df = make_df(spark, LOADED_HISTORY, [snapshot_row(" 70", monday(2))])
    # The correction also supersedes the quarantined row for the same market and date.
    reload_history_date(correction_df, output_dir, monday(2), market="JP")
    assert read_rows_and_quarantine_count() == (
        [*first_week, (monday(2), "JP", "70"), (monday(2), "JP ", "8")],
        3,
    )
    load_history(correction_df, output_dir)
    assert read_rows_and_quarantine_count() == (
        [*first_week, (monday(2), "JP", "70")],
        3,
    )
    reload_history_date(correction_df, output_dir, START_DATE)
    assert read_rows_and_quarantine_count() == ([(monday(2), "JP", "70")], 1)


def test_reload_overwrites_only_target_market_and_date_partition(spark, tmp_path):
    def reload_market(rows: list, market: str) -> list[tuple]:
        data_dir = write_tables(tmp_path / "raw", {LOADED_HISTORY: rows})
        return tuples(
            history_reload(
                spark,
                data_dir,
                day=START_DATE,
                only_market=market,
                output_dir=output_dir,
            ),
            "market",
            "defective",
        )

    output_dir = tmp_path / "out"
    rows = [
        row
        for market in ("081", "033")
        for row in weekly_snapshot_rows("7", "XX", market=market)
    ]
    history_partitioned_load(
        spark,
        write_tables(tmp_path / "raw", {LOADED_HISTORY: rows}),
        output_dir=output_dir,
    )
    original_files = set(output_dir.rglob("part-*"))
    assert reload_market([{**row, "nb_defective_issue": 1} for row in rows], "081") == [
        ("081", 1)
    ]
    assert {
        path.parts[-3:-1] for path in set(output_dir.rglob("part-*")) - original_files
    } == {(f"date_kpi={START_DATE}", "market=081")}
    flags_df = weekly_breach_flags(spark, str(output_dir), policy=Policy(market="081"))
    assert tuples(flags_df, "date_kpi", "defective_breach") == [
        (START_DATE, False),
        (monday(2), True),
    ]
    assert reload_market([], "033") == [] and reload_market(
        weekly_snapshot_rows("7", "X", market="a/b=%"), "a/b=%"
    ) == [("a/b=%", 50)]
    stored_rows = tuples(
        read_table(spark, output_dir, LOADED_HISTORY), "date_kpi", "market"
    )
    assert stored_rows == [
        (START_DATE, "081"),
        (START_DATE, "a/b=%"),
        (monday(2), "033"),
        (monday(2), "081"),
    ]


def test_empty_report_reads_back_empty(spark, empty_data, tmp_path):
    weekly_quality_report(spark, empty_data, output_dir=tmp_path)
    assert tuples(read_table(spark, tmp_path, REPORT)) == []


def test_loading_new_date_preserves_existing_partitions(spark, tmp_path):
    for week in (26, 27):
        data_dir = write_tables(
            tmp_path / str(week), {LOADED_HISTORY: [snapshot_row("7", monday(week))]}
        )
        totals_df = history_partitioned_load(
            spark, data_dir, output_dir=tmp_path / "out"
        )
    assert collect_by_key(totals_df, "date_kpi", "n_rows") == {
        monday(26): 1,
        monday(27): 1,
    }


def test_load_rejects_output_dir_equal_to_input_dir(spark, tmp_path):
    data_dir = write_tables(tmp_path, {LOADED_HISTORY: weekly_snapshot_rows("7", "X")})
    with pytest.raises(ValueError, match="another output folder"):
        history_partitioned_load(spark, data_dir, output_dir=f"{data_dir}/")


def test_backfill_overwrites_only_mondays_in_range(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    escalation_backfill(
        spark,
        write_tables(tmp_path / "before", {HISTORY: weekly_snapshot_rows("7", "XXXX")}),
        output_dir=output_dir,
    )
    corrected_dir = write_tables(
        tmp_path / "after", {HISTORY: weekly_snapshot_rows("7", "X.XX")}
    )
    backfilled_df = escalation_backfill(
        spark,
        corrected_dir,
        first_monday=monday(2),
        last_monday=monday(3),
        output_dir=output_dir,
    )
    assert tuples(backfilled_df, "week_no", "defective_streak") == [(3, 1)]
    assert collect_by_key(
        read_output(spark, output_dir, "escalation_decisions"),
        "week_no",
        "defective_streak",
    ) == {1: 1, 3: 1, 4: 4}
    no_breach_dir = write_tables(
        tmp_path / "clean", {HISTORY: weekly_snapshot_rows("7", "....")}
    )
    assert (
        tuples(
            escalation_backfill(
                spark, no_breach_dir, first_monday=monday(3), output_dir=output_dir
            )
        )
        == []
    )
    assert collect_by_key(
        read_output(spark, output_dir, "escalation_decisions"),
        "week_no",
        "defective_streak",
    ) == {1: 1}


def test_streak_upsert_requires_only_saved_state_and_new_mondays(spark, tmp_path):
    def upsert_streaks(batch_name: str, history_rows: list, *weeks: int):
        data_dir = write_tables(tmp_path / batch_name, {HISTORY: history_rows})
        mondays = [monday(week) for week in weeks]
        state_df = incremental_streak_upsert(
            spark, data_dir, mondays=mondays, output_dir=tmp_path / "state"
        )
        return collect_by_key(
            state_df, "seller_id", "last_monday", "defective_streak", "observed_weeks"
        )

    upsert_streaks(
        "first",
        [
            *weekly_snapshot_rows("stays", "XX"),
            *weekly_snapshot_rows("leaves", "XX"),
            snapshot_row("stays", START_DATE - timedelta(7), 50),
        ],
        1,
        2,
    )
    expected = {
        "stays": (monday(4), 4, 4),
        "leaves": (monday(2), 2, 2),
        "joins": (monday(4), 0, 1),
    }
    assert (
        upsert_streaks(
            "skips a week",
            weekly_snapshot_rows("stays", "__XX")
            + weekly_snapshot_rows("joins", "___."),
            4,
        )
        == expected
    )
    assert (
        upsert_streaks("repeats", weekly_snapshot_rows("stays", "__.."), 3, 4)
        == expected
    )


def test_invalid_input_rows_are_stored_with_failed_rule(spark, tmp_path):
    seller = {"seller_id": "7", "market": "JP"}
    contact = {"seller_id": "7", "email": "a@shop.example"}
    tables = {
        LOADED_HISTORY: [snapshot_row("7", START_DATE, -1)] * 3,
        SELLERS: [seller, {"seller_id": "8"}],
        CONTACTS: [contact, {"seller_id": "7 ", "email": "bad"}],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    output_dir = str(tmp_path / "out")
    input_validation(spark, data_dir, output_dir=output_dir)
    failures = tuples(read_output(spark, output_dir, "input_failures"))
    assert [
        (*failure[:3], json.loads(failure[3])["seller_id"]) for failure in failures
    ] == [
        ("contacts", "no_valid_address", 1, "7 "),
        ("contacts", "repeated_key", 1, "7 "),
        ("quality_history", "negative_count", 3, "7"),
        ("quality_history", "repeated_row", 2, "7"),
        ("sellers", "null_key", 1, "8"),
    ]
    seller_directory(spark, data_dir, output_dir=output_dir)
    assert tuples(
        read_output(spark, output_dir, "sellers_quarantine"), "seller_id"
    ) == [("8",)]
