"""Tests for CSV imports, CSV exports and user-authored templates."""

from __future__ import annotations

import csv
import io
import re
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shopwarden.operators.csv_records import parse_record_cells, split_records
from shopwarden.plans.dispatch.exports import report_csv_dispatch
from shopwarden.plans.dispatch.ledger_sheets import (
    adopt_ledger_sheets,
    ledger_sheet_round_trip,
)
from shopwarden.plans.dispatch.ledgers import LedgerStore
from shopwarden.plans.dispatch.runs import notice_dispatch_run
from shopwarden.plans.dispatch.sheets import notice_html_bodies, read_sheet
from shopwarden.plans.dispatch.templates import template_placeholder_audit
from shopwarden.plans.escalation.this_week import weekly_quality_report
from shopwarden.policy import EMAIL_TYPES
from shopwarden.sources.schemas import (
    CONTACTS,
    CSV_FILES,
    HISTORY,
    REPORT,
    SELLERS,
    SHEET,
    TEMPLATES,
    TRACKING,
)
from shopwarden.sources.tables import read_output, read_table
from tests.builders import (
    FIRST,
    FIRST_LOG,
    LAST,
    LAST_LOG,
    SENT_AT,
    START_DATE,
    notice,
    sheet_row,
    snapshot_row,
    templates,
)
from tests.support import (
    columns,
    collect_by_key,
    read_latest_summary,
    tuples,
    write_tables,
)


def strict_records(content: str | None) -> list[list[str]] | None:
    try:
        lines = io.StringIO(
            (content or "").removeprefix("\N{BYTE ORDER MARK}"), newline=""
        )
        return [record for record in csv.reader(lines, strict=True) if record]
    except csv.Error:
        return None


def expected_dispatch(files: list[dict]) -> list[tuple]:
    rows, seen_keys = [], set()
    for file in sorted(files, key=lambda file: file["file_id"]):
        records = strict_records(file["content"])
        rows += [(file["file_id"], 0, None, None, "bad_file", [])] * (records is None)
        for record_no, cells in enumerate((records or [])[1:], start=2):
            report_date, _, seller_id, seller_name, *_, action, email = (
                cells + [None] * 20
            )[:20]
            addresses = map(str.strip, (email or "").split(","))
            valid_addresses = [
                address
                for address in addresses
                if re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@]+", address)
            ]
            conditions = {
                "short_row": len(cells) < 20,
                "no_email": not email,
                "no_action": action in ("", "No Action"),
            }
            conditions |= {
                "error": action not in EMAIL_TYPES or not valid_addresses,
                "sent": True,
            }
            outcome = next(
                candidate for candidate, is_met in conditions.items() if is_met
            )
            is_first = (
                outcome == "sent"
                and (report_date, seller_id, action, email) not in seen_keys
            )
            seen_keys.add((report_date, seller_id, action, email))
            rows.append(
                (
                    file["file_id"],
                    record_no,
                    seller_id,
                    seller_name,
                    outcome,
                    valid_addresses * is_first,
                )
            )
    return rows


def test_csv_parsing_matches_python_strict_reader(spark):
    texts = [
        "".join(characters)
        for size in range(7)
        for characters in product('a,"\r\n', repeat=size)
    ]
    texts += [
        None,
        '\N{BYTE ORDER MARK}"\\",\u2028 é',
        '"' + 'x""\n' * 20_000 + '"' + ',a\r\n"b"' * 20_000,
    ]
    records_df = split_records(
        columns(spark, file_id=list(range(len(texts))), content=texts)
    )
    expected = []
    for file_id, records in enumerate(map(strict_records, texts)):
        expected += (
            [(file_id, 0, None)]
            if records is None
            else [(file_id, *row) for row in enumerate(records, 1)]
        )
    assert (
        tuples(records_df.select("file_id", "record_no", parse_record_cells("record")))
        == expected
    )


def test_csv_dispatch_is_idempotent(spark, medium_data, tmp_path):
    expected = expected_dispatch(pq.read_table(CSV_FILES.path(medium_data)).to_pylist())
    for _ in range(2):
        assert (
            tuples(report_csv_dispatch(spark, medium_data, ledger_dir=tmp_path))
            == expected
        )
        ledger_store = LedgerStore(spark, str(tmp_path))
        assert (
            ledger_store.outbox().count()
            == ledger_store.logs().count()
            == sum(len(row[-1]) for row in expected)
        )
    expected_rejects = [
        row[:2] for row in expected if row[4] not in ("sent", "no_action")
    ]
    assert (
        tuples(read_output(spark, tmp_path, "rejected_records"), "file_id", "record_no")
        == expected_rejects
    )


def test_csv_dispatch_reads_files_from_directory(spark, tmp_path):
    record = ",".join(sheet_row(7, seller_name="é")["cells"])
    (tmp_path / "in").mkdir()
    files = {
        "b.csv": f'header\n{record},extra\r{record}\n\nx,y,"z"',
        "a.csv": f'header\n"cut,{record}',
    }
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content.encode())
    data_dir = write_tables(tmp_path, {TEMPLATES: templates(), CSV_FILES: []})
    assert tuples(
        report_csv_dispatch(
            spark, data_dir, csv_dir=f"{data_dir}/in", ledger_dir=f"{data_dir}/out"
        )
    ) == [
        (1, 0, None, None, "bad_file", []),
        (2, 2, "7", "é", "sent", ["a@shop.example"]),
        (2, 3, "7", "é", "sent", []),
        (2, 4, "z", None, "short_row", []),
    ]
    assert "3 sheet rows" in read_latest_summary(f"{data_dir}/out", "dispatch_summary")
    assert tuples(report_csv_dispatch(spark, data_dir)) == []


def test_report_export_part_files_concatenate_into_one_ordered_csv(
    spark, tmp_path, many_slices
):
    history = [snapshot_row(str(n), START_DATE, 900 - n) for n in range(300)]
    data_dir = write_tables(tmp_path, {HISTORY: history, SELLERS: [], CONTACTS: []})
    weekly_quality_report(
        spark, data_dir, run_date=START_DATE, output_dir=tmp_path / "out"
    )
    part_files = sorted(Path(tmp_path, "out").rglob("*.csv"))
    header, *rows = csv.reader(
        io.StringIO("".join(part.read_text(encoding="utf-8") for part in part_files))
    )
    assert (
        len(part_files) > 3
        and header == REPORT.columns
        and [row[2] for row in rows] == list(map(str, range(300)))
    )
    assert tuples(
        read_sheet(spark, data_dir, f"{data_dir}/out/quality_report_csv/{START_DATE}")
    ) == list(enumerate(rows, start=2))


def test_log_round_trip_preserves_row_order_across_part_files(
    spark, tmp_path, many_slices
):
    log_rows = [
        notice(3 * n, f"{n:05d}", notes=' a,"b"\r\n\\', defective_rate=n / 7e9)
        for n in reversed(range(200))
    ]
    result_df = ledger_sheet_round_trip(
        spark,
        write_tables(tmp_path, {FIRST_LOG: log_rows}),
        output_dir=tmp_path / "out",
    )
    actual = tuples(
        result_df, "sheet_row", "seller_id", "notes", "defective_rate", "sent_at"
    )
    assert actual == [
        (n + 2, f"{n:05d}", ' a,"b"\r\n\\', n / 7e9, SENT_AT) for n in range(200)
    ]
    parsed_files = [
        strict_records(path.read_bytes().decode())
        for path in tmp_path.glob("out/first_warning_log.csv/*/*.csv")
    ]
    assert len(parsed_files) > 3 and {
        len(record) for file in parsed_files for record in file
    } == {14}
    assert {(file[0][9], file[1][9]) for file in parsed_files} == {
        ("sent_at", "2025/09/01 09:00:00")
    }


def test_dispatch_appends_to_ledgers_imported_from_manual_sheets(spark, tmp_path):
    sheets = {
        TRACKING: f"ID,Mail\na,a@shop.example,007,{FIRST},2025/09/01 09:00:00,2025/02/30 09:00:00,No,many\nb\n",
        FIRST_LOG: "Any header\r\n7,Shop,a@shop.example,4.25%,,1.0E-5,,1,,soon,,No,Pending,,extra\r\n8\r\n",
        LAST_LOG: "Only a header\n",
    }
    for ledger, text in sheets.items():
        (tmp_path / f"{ledger.name}.csv").write_bytes(text.encode())
    data_dir = write_tables(tmp_path, {SHEET: [sheet_row(9)], TEMPLATES: templates()})
    ledger_dir = str(tmp_path / "ledgers")
    imported = tuples(adopt_ledger_sheets(spark, data_dir, ledger_dir=ledger_dir))
    assert (
        tuples(adopt_ledger_sheets(spark, data_dir, ledger_dir=ledger_dir)) == imported
    )
    assert tuples(read_table(spark, ledger_dir, TRACKING)) == [
        ("a", "a@shop.example", "007", FIRST, SENT_AT, None, "No", None),
        ("b", "", "", "", None, None, "", None),
    ]
    notice_dispatch_run(spark, data_dir, ledger_dir=ledger_dir)
    log_rows = tuples(
        read_table(spark, ledger_dir, FIRST_LOG),
        "log_row",
        "seller_id",
        "defective_rate",
        "appearance_rate",
    )
    assert log_rows == [
        (2, "7", None, 0.00001),
        (3, "8", None, None),
        (4, "9", 0.0, 0.0),
    ]
    with pytest.raises(ValueError, match="before the first dispatch"):
        adopt_ledger_sheets(spark, data_dir, ledger_dir=ledger_dir)


def test_known_placeholders_are_substituted_and_blanks_are_counted(spark, tmp_path):
    placeholders = [
        *REPORT.columns,
        "has_defective_issue",
        "has_appearance_issue",
        "defective_pct",
        "coupon",
        "Seller_Name",
    ]
    body = "|".join(f"{{{name}}}" for name in placeholders)
    rows = [
        sheet_row(2, seller_tiering="<Gold>"),
        sheet_row(3, seller_id="2"),
        sheet_row(4),
        sheet_row(5, LAST),
    ]
    data_dir = write_tables(tmp_path, {SHEET: rows, TEMPLATES: templates(body)})
    audit_df = template_placeholder_audit(
        spark, data_dir, draft="{seller_tiering}{{seller_tiering}}{}{a b}"
    )
    metric_columns = ("occurrences", "known", "messages", "blank_messages")
    assert collect_by_key(
        audit_df.filter("is_draft"), "placeholder", *metric_columns
    ) == {"seller_tiering": (2, True, 3, 2)}
    body_metrics = collect_by_key(
        audit_df.filter(
            "template_name = 'first_warning_neither' AND part = 'html_body'"
        ),
        "placeholder",
        *metric_columns,
    )
    assert (body_metrics["seller_tiering"], body_metrics["defective_pct"]) == (
        (1, True, 2, 1),
        (1, True, 2, 0),
    )
    html = collect_by_key(notice_html_bodies(spark, data_dir), "row_no", "html_body")[2]
    assert (
        set(re.findall(r"{(\w+)}", html))
        == {name for name in body_metrics if not body_metrics[name][1]}
        == {"coupon", "Seller_Name"}
    )
    assert "|&lt;Gold&gt;|" in html and "|false|false|0.00%|" in html
