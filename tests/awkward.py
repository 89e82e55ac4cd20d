"""Generate a full set of small tables in which almost every value is an edge case.

All data is synthetic, and the malformed values are deliberate. Values are sampled from short lists to produce
duplicate keys and timestamp ties. One hot seller, message and address each account for about a third of their table.
"""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

from shopwarden.policy import DEFAULT_RUN_AT, EMAIL_TYPES
from shopwarden.sources import schemas
from shopwarden.sources.schemas import Table
from tests.builders import HEADER_ROW, Row, utc_midnight, monday, templates

LONG_ID = "1234567890123456789012"
SELLER_IDS = [
    *(
        "7",
        "007",
        "7.0",
        "7.50",
        "7.5",
        "7.",
        "7e0",
        "-7",
        "７",
        "7AP",
        "7APAP",
        "7ap",
        "7 AP",
        "AP",
        "0",
        "00.00",
    ),
    *(
        " 12",
        "12\t",
        "\xa012\u3000",
        "12\n",
        "\u200312",
        "012AP",
        "",
        " ",
        None,
        LONG_ID,
        LONG_ID[:-1] + "3",
    ),
    *("a b&c=d/é~*'(!)%21+", "<i>", "😀", "ｚ", "{seller_name}"),
    *map(str, range(100, 112)),
]
NAMES = [
    *(
        None,
        "",
        " padded ",
        "株式会社",
        "😀",
        "ｚ",
        "A",
        "a",
        "100% $1 %s \\",
        "<b a=\"1\">Tom & 'Jo'</b>",
    ),
    *(
        "{seller_id} {seller_name}",
        "two\nlines",
        "old\r\nbreak",
        "lone\rreturn",
        'a,"b",c',
        "#note",
        '"',
        "null",
    ),
]
ADDRESSES = [
    *(
        "a@shop.example",
        "A@Shop.Example",
        "é@shop.example",
        "É@shop.example",
        " b@shop.example\u3000",
        "c@x.y\n",
    ),
    *(
        "",
        "bad",
        "a@b",
        "a@.b",
        "a@b.",
        "a@..b",
        "@b.c",
        "a@@b.c",
        "a＠b.c",
        "a b@c.d",
        "a@b.c;d@e.f",
        "a@b\xa0c.d",
    ),
]
EMAIL_TYPE_VALUES = [
    *EMAIL_TYPES * 3,
    "send first warning",
    "Send Last Warning ",
    "Send Reminder",
    "",
    None,
]
FLAGS = ["Yes", "Yes", "No", "No", "No", "yes", "", None]
STATUSES = [
    "Pending",
    "In Progress",
    "Resolved",
    "Resolved",
    " Resolved ",
    "straße",
    "<b>",
    "",
    " ",
    None,
]
NOTES = ["", "", " ", None, "called", " called again\t", "No notes", "a & <b>\nc"]
LABELS = ["Critical", "Alerting", "Historical", "", "", "", None, "<Ö>"]
RATE_CELLS = ["0.0425", "0.00125", "0.010050", "-0.5", "-0", "1"]
RATE_CELLS += ["1e-3", ".5", "5.", " 0.1", "0.1\n", "NaN", "４", "", None]
COUNT_CELLS = [
    "0",
    "1",
    "4",
    "007",
    "-3",
    "+3",
    "3.0",
    "9223372036854775807",
    "9223372036854775808",
    "5\n",
    "",
    None,
]
DATE_CELLS = [
    "2025-09-15",
    "2025-09-15",
    "2025-09-08",
    "2024-02-29",
    "2025-02-30",
    "2025-9-8",
    "2025-09-08 ",
    "",
    None,
]

# Issue and delivery counts giving rates that are clean, in breach, at a threshold, a rounding tie, negative or undefined.
BASELINE_COUNTS = [(0, 0, 1000), (3, 0, 100), (1000, 250, 33333), (1, 1, 2)]
BASELINE_COUNTS += [(5, 5, 0), (-2, -1, 640), (3, 3, -2), (None, None, None)]
BREACH_COUNTS = [
    (41, 0, 640),
    (41, 0, 640),
    (4, 1, 100),
    (0, 2, 200),
    (50, 50, 1000),
    (50, 50, 1000),
    (9, None, 10),
]

# Offsets that fall on both sides of every time limit and of midnight in Tokyo.
DELAYS = [
    timedelta(minutes=m)
    for m in (0, 0, -1, 29, 30, 60, 61, 24 * 60, 48 * 60, 48 * 60 + 1, 7 * 24 * 60)
]
DELAYS += [timedelta(minutes=30, microseconds=1), timedelta(microseconds=999_999)]
LOAD_DELAYS = [timedelta(hours=-3)] * 12 + [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(7),
    timedelta(40),
]
SEND_TIMES = [
    DEFAULT_RUN_AT - timedelta(days=days, hours=hours)
    for days in (0, 1, 2, 3, 7, 30, 35, 42, 70, 105)
    for hours in (0, 9, 9.5)
]


class _RandomValueGenerator(random.Random):
    def hot(self, values: list, hot_value):
        return hot_value if self.random() < 1 / 3 else self.choice(values)

    def seller(self) -> str | None:
        return self.hot(SELLER_IDS, "7")

    def addresses(self) -> str | None:
        return self.choice(
            [
                None,
                *[
                    ",".join(self.choices(ADDRESSES, k=n))
                    for n in (1, 1, 1, 2, 2, 3, 9)
                ],
            ]
        )

    def moment(self, nullable: bool = False):
        return (
            None
            if nullable and self.random() < 0.15
            else self.choice(SEND_TIMES) + self.choice(DELAYS)
        )

    def sent_at(self):
        return self.choice([*SEND_TIMES, None, None])


def _generate_history_rows(rng: _RandomValueGenerator) -> list[Row]:
    def make_row(
        seller_id: str | None,
        day: date | None,
        counts: tuple,
        market: str | None = "JP",
    ) -> Row:
        delay = rng.choice(LOAD_DELAYS)
        values = (
            day,
            market,
            seller_id,
            *counts,
            utc_midnight(day or monday(1)) + delay,
        )
        return dict(zip(schemas.LOADED_HISTORY.columns, values, strict=True))

    rows = []
    for seller_id in SELLER_IDS:
        counts = rng.choice(BASELINE_COUNTS + BREACH_COUNTS)
        for week in range(-1, 28):
            counts = (
                counts
                if rng.random() < 0.7
                else rng.choice(BASELINE_COUNTS + BREACH_COUNTS)
            )
            rows += [
                make_row(seller_id, monday(week), counts)
                for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2]))
            ]
    for _ in range(600):
        random_day = monday(rng.randint(-1, 27)) + timedelta(rng.randrange(7))
        day = rng.choice([None, monday(26), monday(25), *[random_day] * 7])
        market = rng.choice(
            ["JP", "JP", "JP", "FR", "jp", "JP ", "007", "a/b=%", "", None]
        )
        rows.append(
            make_row(
                rng.choice(SELLER_IDS),
                day,
                rng.choice(BASELINE_COUNTS + BREACH_COUNTS),
                market,
            )
        )
    rows += [
        make_row("4821AP", monday(rng.randint(22, 27)), BREACH_COUNTS[0])
        for _ in range(len(rows) // 2)
    ]
    return [*rows, *rows[::50], make_row(None, date(2025, 1, 5), BASELINE_COUNTS[0])]


def _generate_sheet_rows(rng: _RandomValueGenerator) -> list[Row]:
    def generate_cells() -> list[str | None]:
        metric_choices = [
            RATE_CELLS,
            COUNT_CELLS,
            COUNT_CELLS,
            LABELS,
            EMAIL_TYPE_VALUES,
        ]
        column_choices = [
            DATE_CELLS,
            NAMES,
            SELLER_IDS,
            *[NAMES] * 4,
            *metric_choices,
            *metric_choices,
            NAMES,
            [*EMAIL_TYPE_VALUES, "No Action"],
        ]
        return [*map(rng.choice, column_choices), rng.addresses(), "extra"][
            : rng.choice([0, 19, 21, *[20] * 12])
        ]

    rows = [generate_cells() for _ in range(200)]
    row_to_duplicate = next(
        row
        for row in rows
        if len(row) == 20 and row[18] in EMAIL_TYPES and "a@shop" in (row[19] or "")
    )
    rows += [
        [*row[:3], rng.choice(NAMES), *row[4:]]
        for row in [*rows[:20], *[row_to_duplicate] * 100]
    ]
    rng.shuffle(rows)
    return [
        HEADER_ROW,
        *[
            {"row_no": 2 + 3 * index, "cells": row}
            for index, row in enumerate([*rows, [None] * 20])
        ],
    ]


def _build_template_rows() -> list[Row]:
    placeholders = ["seller_name", "seller_id", "time_period", "longest_streak"]
    placeholders += ["suspension_date", "appeal_deadline", "unknown"]
    placeholders += [
        f"{metric}_{suffix}"
        for metric in schemas.REPORT_METRICS
        for suffix in ("pct", "label", "class", "weeks")
    ]
    rows = templates(
        "100% {} %s $1 {" + "|".join(f"{{{name}}}" for name in placeholders) + "}"
    )
    rows = {
        row["template_name"]: {
            **row,
            "html_body": row["template_name"] + row["html_body"],
        }
        for row in rows
    }
    for name in (
        "last_warning_both",
        "first_warning_defective",
        "suspension_defective",
    ):
        rows[name]["html_body"] = None
    for name in ("suspension_both", "first_warning_neither", "last_warning_neither"):
        del rows[name]
    conflicting_row = {
        **rows["last_warning_appearance"],
        "template_name": "z_rival",
        "subject": "rival",
        "html_body": "rival",
    }
    return [
        conflicting_row,
        *rows.values(),
        {**conflicting_row, "template_name": "stray", "email_type": "Send Reminder"},
    ]


def _log(rng: _RandomValueGenerator, num_rows: int) -> list[Row]:
    rates = [0.0425, 0.00125, 0.01005, -0.5, 0.0, math.nan, math.inf, None]
    metric_choices = [rates, LABELS, rates, LABELS, [1, 4, None], [0, 5, None]]

    def make_row(log_row: int) -> Row:
        recipient = (
            log_row,
            rng.seller(),
            rng.choice(NAMES),
            rng.choice([*ADDRESSES, None]),
        )
        metrics = [rng.choice(choices) for choices in metric_choices]
        timestamps = (rng.sent_at(), rng.moment(nullable=True))
        response = [rng.choice(choices) for choices in (FLAGS, STATUSES, NOTES)]
        return dict(
            zip(
                schemas.LOG_SCHEMA.fieldNames(),
                [*recipient, *metrics, *timestamps, *response],
                strict=True,
            )
        )

    return [
        make_row(log_row) for log_row in rng.sample(range(2, 3 * num_rows), num_rows)
    ]


def _generate_request_rows(rng: _RandomValueGenerator) -> list[Row]:
    def generate_params() -> list[tuple]:
        values = {
            "action": rng.choice(
                [
                    *["open"] * 8,
                    *["updateResponse"] * 6,
                    "viewHistory",
                    "Open",
                    "help",
                    "",
                    None,
                ]
            ),
            "id": rng.hot(
                [*[f"m-{n}" for n in range(170)], "M-1", " m-1", "", None], "m-0"
            ),
            "sellerId": rng.choice([rng.seller(), rng.seller(), "nobody"]),
            "emailType": rng.choice(EMAIL_TYPE_VALUES),
            "status": rng.choice(STATUSES),
            "notes": rng.choice(NOTES),
        }
        return [item for item in values.items() if rng.random() < 0.9]

    return [
        {"request_id": n, "ts": rng.moment(), "params": generate_params()}
        for n in rng.sample(range(5000), 1500)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[Table, list[Row]]:
    rng = _RandomValueGenerator(seed)
    chained_contacts = [
        {
            "seller_id": f"c{n * 7 % 9}",
            "email": f"{n}@chain.example,{n + 1}@Chain.example",
        }
        for n in range(9)
    ]
    shared_email_contacts = [
        {"seller_id": f"client{n}", "email": "desk@agency.example"} for n in range(30)
    ]
    bridge_contacts = [
        {"seller_id": "7AP", "email": "0@chain.example"},
        {"seller_id": "client3", "email": "4@chain.example"},
    ]
    return {
        schemas.LOADED_HISTORY: _generate_history_rows(rng),
        schemas.SELLERS: [
            {
                "seller_id": rng.seller(),
                "market": rng.choice(["JP", "JP", "JP", "FR", "jp", "", None]),
                "seller_name": rng.choice(NAMES[:6]),
                **{
                    name: rng.choice(["Gold", "gold", "", None])
                    for name in schemas.SELLER_ATTRIBUTES[1:]
                },
            }
            for _ in range(150)
        ],
        schemas.CONTACTS: [
            *[
                {"seller_id": rng.hot(SELLER_IDS, "4821AP"), "email": rng.addresses()}
                for _ in range(60)
            ],
            *chained_contacts,
            *shared_email_contacts,
            *bridge_contacts * 2,
        ],
        schemas.SHEET: _generate_sheet_rows(rng),
        schemas.TEMPLATES: _build_template_rows(),
        schemas.TRACKING: [
            {
                "tracking_id": f"m-{n}" if n < 199 else "",
                "email": rng.hot([rng.addresses()], "a@shop.example"),
                "seller_id": rng.seller(),
                "email_type": rng.choice(EMAIL_TYPE_VALUES),
                "sent_at": rng.sent_at(),
                "opened_at": rng.moment(nullable=True),
                "opened": rng.choice(FLAGS),
                "view_count": rng.choice([0, 1, 3, -1, None]),
            }
            for n in range(200)
        ],
        **{
            log: _log(rng, num_rows)
            for log, num_rows in zip(schemas.LOGS.values(), (90, 50, 40), strict=True)
        },
        schemas.REQUESTS: _generate_request_rows(rng),
        schemas.MANUAL_UPDATES: [
            {
                "update_id": update_id,
                "ts": rng.moment(),
                "seller_id": rng.choice([rng.seller()] * 9 + ["nobody"]),
                "email_type": rng.choice(EMAIL_TYPE_VALUES),
                "status": rng.choice(STATUSES),
                "notes": rng.choice(NOTES),
            }
            for update_id in rng.sample(range(5000), 300)
        ],
    }
