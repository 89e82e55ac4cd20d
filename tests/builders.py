"""Short ways to write the rows of small tables. All sellers and addresses are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from itertools import product
from typing import Any

from shopwarden.functions.dates import WEEK
from shopwarden.operators.rendering import ISSUE_VARIANTS
from shopwarden.policy import EMAIL_TYPES, NOTICE_TYPES
from shopwarden.sources.schemas import LOGS, REPORT

Row = dict[str, Any]

FIRST, LAST, SUSPEND = EMAIL_TYPES
FIRST_LOG, LAST_LOG, SUSPENSION_LOG = LOGS.values()

START_DATE = date(2025, 3, 10)
SENT_AT = datetime(2025, 9, 1, tzinfo=timezone.utc)


def monday(week: int) -> date:
    """Return the Monday of the given tracked week (1-based)."""
    return START_DATE + (week - 1) * WEEK


def utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time(), timezone.utc)


def after(**delay: float) -> datetime:
    return SENT_AT + timedelta(**delay)


def snapshot_row(
    seller_id: str | None,
    day: date,
    defective=0,
    appearance=0,
    delivered=1000,
    **other: Any,
) -> Row:
    return {
        "date_kpi": day,
        "market": "JP",
        "seller_id": seller_id,
        "nb_defective_issue": defective,
        "nb_appearance_issue": appearance,
        "nb_orderline_delivered_30d": delivered,
        "loaded_at": utc_midnight(day) - timedelta(hours=3),
        **other,
    }


def weekly_snapshot_rows(
    seller_id: str, defective: str, appearance: str = "", **other: Any
) -> list[Row]:
    """Build one snapshot per pattern character, starting at week 1: "X" is a breach, "." is clean, "_" skips the week."""
    weeks = enumerate(
        zip(defective, appearance or "." * len(defective), strict=True), start=1
    )
    issue_counts = {"X": 50, ".": 0}
    return [
        snapshot_row(seller_id, monday(week), issue_counts[d], issue_counts[a], **other)
        for week, (d, a) in weeks
        if d != "_"
    ]


def sheet_row(
    row_no: int,
    action: str | None = FIRST,
    email: str | None = "a@shop.example",
    **cells: str,
) -> Row:
    values = {
        "date_kpi": "2025-09-15",
        "seller_id": str(row_no),
        "final_email_action": action,
        "email": email,
        **cells,
    }
    return {
        "row_no": row_no,
        "cells": [values.get(name, "") for name in REPORT.columns],
    }


HEADER_ROW = {"row_no": 1, "cells": REPORT.columns}


def templates(html_body: str = "<p>{seller_name}</p>") -> list[Row]:
    return [
        {
            "template_name": f"{notice.stem}_{variant}",
            "email_type": notice.email_type,
            "issue_variant": variant,
            "subject": f"{notice.title} for {{seller_name}}",
            "text_body": f"{{seller_name}}: {variant}",
            "html_body": html_body,
        }
        for notice, variant in product(NOTICE_TYPES, ISSUE_VARIANTS)
    ]


def message(tracking_id: str, seller_id: str | None = "7", **other: Any) -> Row:
    defaults = {
        "email": "a@shop.example",
        "email_type": FIRST,
        "sent_at": SENT_AT,
        "opened": "No",
        "view_count": 0,
    }
    return {"tracking_id": tracking_id, "seller_id": seller_id, **defaults, **other}


def notice(log_row: int, seller_id: str | None = "7", **other: Any) -> Row:
    defaults = {
        "sent_at": SENT_AT,
        "response_received": "No",
        "resolution_status": "Pending",
        "notes": "",
    }
    return {
        "log_row": log_row,
        "seller_id": seller_id,
        "email": "a@shop.example",
        **defaults,
        **other,
    }


def request_row(request_id: int, ts: datetime, **params: str | None) -> Row:
    return {"request_id": request_id, "ts": ts, "params": list(params.items())}


def hit(request_id: int, tracking_id: str, ts: datetime) -> Row:
    return request_row(request_id, ts, action="open", id=tracking_id)


def response_update_request(
    request_id: int, ts: datetime, seller_id: str = "7", **params: str | None
) -> Row:
    return request_row(
        request_id,
        ts,
        **{
            "action": "updateResponse",
            "sellerId": seller_id,
            "emailType": FIRST,
            **params,
        },
    )


def history_lookup_request(request_id: int, seller_id: str) -> Row:
    return request_row(request_id, SENT_AT, action="viewHistory", sellerId=seller_id)


def staff_update_row(
    update_id: int,
    ts: datetime,
    status: str | None,
    notes: str | None = "",
    **other: Any,
) -> Row:
    row = {"seller_id": "7", "email_type": FIRST, "status": status, "notes": notes}
    return {"update_id": update_id, "ts": ts, **row, **other}
