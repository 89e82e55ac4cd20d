"""Tests comparing column expressions with Python reference results on generated and hand-picked values."""

from __future__ import annotations

import html
import math
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction
from urllib.parse import quote
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopwarden.functions import addresses, dates, ids, numbers, text
from tests.builders import START_DATE
from tests.support import columns, collect_records

few_large_examples = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def evaluate_expression(spark, expression, **column_values):
    return [
        row["result"]
        for row in collect_records(
            columns(spark, **column_values).select(expression.alias("result"))
        )
    ]


def assert_expression_results(spark, expression, expected: dict):
    assert (
        dict(
            zip(
                expected,
                evaluate_expression(spark, expression, x=list(expected)),
                strict=True,
            )
        )
        == expected
    )


def exact_rate(issues: int, delivered: int) -> float | None:
    if delivered == 0:
        return None
    rate = Fraction(issues, delivered)
    return math.copysign(math.floor(abs(rate) * 10**6 + Fraction(1, 2)), rate) / 10**6


@few_large_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**9), 10**9), st.integers(-(10**12), 10**12)),
        min_size=100,
    )
)
def test_issue_rate_is_exact_for_large_counts(spark, pairs):
    issues, delivered = map(list, zip(*pairs, strict=True))
    assert evaluate_expression(
        spark, numbers.issue_rate("n", "d"), n=issues, d=delivered
    ) == [exact_rate(*p) for p in pairs]


def test_issue_rate_rounds_half_away_from_zero(spark):
    pairs = [
        (n, d)
        for n in range(-200, 200)
        for d in (-640, 0, 128, 640, 3200, 16000, 80000, 400000, 2000000)
    ]
    issues, delivered = map(list, zip(*pairs, strict=True))
    assert evaluate_expression(
        spark, numbers.issue_rate("n", "d"), n=issues, d=delivered
    ) == [exact_rate(*p) for p in pairs]


def test_format_percent_rounds_exact_double_value(spark):
    rates = [millionths / 1e6 for millionths in range(-20_000, 200_001, 5)] + [
        12345.678
    ]
    expected = [
        f"{Decimal(rate * 100).quantize(Decimal('0.01'), ROUND_HALF_UP)}%"
        for rate in rates
    ]
    assert evaluate_expression(spark, numbers.format_percent("x"), x=rates) == expected


def test_format_percent_preserves_precision_of_large_values(spark):
    rates = [
        sign * 1.2345678901234567 * 1.5**power
        for power in range(55, 197)
        for sign in (1, -1)
    ]
    exact_values = [
        Decimal(rate * 100).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=50))
        for rate in rates
    ]
    assert evaluate_expression(spark, numbers.format_percent("x"), x=rates) == [
        f"{value}%" for value in exact_values
    ]


def test_format_percent_treats_null_and_non_finite_values_as_zero(spark):
    assert (
        evaluate_expression(
            spark, numbers.format_percent("x"), x=[None, math.nan, -math.inf, -0.0]
        )
        == ["0.00%"] * 4
    )


def test_rates_round_trip_through_formatting_and_parsing(spark):
    rates = [0.0, 0.000001, 0.0004, 0.064063, 1.0, -2.5, 25_000_000.0]
    assert (
        evaluate_expression(
            spark, numbers.plain_decimal(numbers.format_rate("x")), x=rates
        )
        == rates
    )


def test_only_plain_ascii_numbers_are_parsed(spark):
    unparseable = dict.fromkeys(
        ["+3", " 3", "3\n", "３", "3e0", "3,5", ".5", "", None], 0
    )
    assert_expression_results(
        spark,
        numbers.plain_decimal("x"),
        {"-0.25": -0.25, "007": 7, "5.": 0, "NaN": 0, **unparseable},
    )
    assert_expression_results(
        spark,
        numbers.plain_integer("x"),
        {"-3": -3, "007": 7, "3.0": 0, str(2**63): 0, **unparseable},
    )


def test_trim_removes_exactly_unicode_whitespace(spark):
    characters = [chr(code) for code in range(0x3100)] + [
        "\N{ZERO WIDTH NO-BREAK SPACE}"
    ]
    # Python treats the four ASCII separator control characters as whitespace; Unicode does not.
    expected = [
        "a b" if c.isspace() and c not in "\x1c\x1d\x1e\x1f" else f"{c}a b{c}"
        for c in characters
    ]
    assert (
        evaluate_expression(
            spark, text.trim_whitespace("x"), x=[f"{c}a b{c}" for c in characters]
        )
        == expected
    )


@few_large_examples
@given(st.lists(st.text(), min_size=50))
def test_url_and_html_escaping_match_standard_library(spark, values):
    values = [*values, "".join(map(chr, range(128))), "%21 &amp;"]
    assert evaluate_expression(spark, text.encode_url_component("x"), x=values) == [
        quote(v, safe="!~*'()") for v in values
    ]
    assert evaluate_expression(spark, text.escape_html("x"), x=values) == [
        html.escape(v).replace("#x27", "#39") for v in values
    ]


def test_placeholder_substitution_is_not_recursive(spark):
    rendered = F.printf(
        text.to_printf_pattern("x", ["a", "b"]), F.lit("{b} %s $1"), F.lit("{a}")
    )
    assert_expression_results(
        spark,
        rendered,
        {"{a}|{b}|{a}|{c}|5%": "{b} %s $1|{a}|{b} %s $1|{c}|5%", None: None},
    )


def test_shown_id_strips_one_uppercase_suffix(spark):
    assert_expression_results(
        spark,
        ids.shown_id(text.trim_whitespace("x")),
        {" 12AP ": "12", "12APAP": "12AP", "12ap": "12ap", "AP": ""},
    )


def test_ledger_key_normalizes_only_plain_decimals(spark):
    numeric = {
        "007": "7",
        " 7.0\t": "7",
        "7.50": "7.5",
        "700": "700",
        "000": "0",
        "00.010": "0.01",
        "100.00": "100",
    }
    unchanged = {
        value: value
        for value in [
            "7.",
            ".5",
            "07e0",
            "-07",
            "07AP",
            "12D",
            "1234567890123456789012",
        ]
    }
    assert_expression_results(
        spark, ids.ledger_key("x"), {**numeric, **unchanged, " ": None, None: None}
    )


def test_deterministic_id_distinguishes_column_boundaries(spark):
    generated_ids = evaluate_expression(
        spark,
        ids.deterministic_id(F.col("a"), F.col("b")),
        a=["ab", "a", 'a","', "ab"],
        b=["c", "bc", "", "c"],
    )
    assert len(set(generated_ids)) == 3 and generated_ids[0] == generated_ids[3]


def test_email_address_validation(spark):
    valid = dict.fromkeys(["a@b.c", "é@店.example", "a@..b", "a;b@c.d"], True)
    invalid = dict.fromkeys(
        [
            "a@b",
            "a@.b",
            "a@b.",
            "@b.c",
            "a@@b.c",
            "a＠b.c",
            "a@b.c\n",
            "a\xa0b@c.d",
            "",
        ],
        False,
    )
    assert_expression_results(spark, addresses.is_valid_address("x"), valid | invalid)
    assert_expression_results(
        spark,
        addresses.count_valid_addresses("x"),
        {"a@b.c, bad,,a@b.c\t": 2, "": 0, None: 0},
    )


def test_report_monday_maps_sunday_to_next_day(spark):
    expected = {
        START_DATE + timedelta(days): START_DATE + timedelta(7 * (days == 6))
        for days in range(7)
    }
    assert {day: dates.report_monday(day) for day in expected} == expected
    assert_expression_results(spark, dates.report_monday_column("x"), expected)


def test_week_label_counts_from_week_containing_start_date(spark):
    labels = {
        date(2025, 2, 24): "Week -1",
        date(2025, 3, 3): "Week 0",
        START_DATE: "Week 1",
        date(2025, 9, 1): "Week 26",
    }
    assert_expression_results(spark, dates.week_label("x", START_DATE), labels)
    assert_expression_results(spark, dates.week_label("x", date(2025, 3, 16)), labels)


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "Europe/Paris"])
def test_local_times_ignore_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    timestamps = [
        datetime(2025, 3, 7, 0, 30, 5, 250, timezone.utc) + timedelta(hours=hours)
        for hours in range(24 * 26)
    ]
    local_times = [timestamp.astimezone(ZoneInfo(zone)) for timestamp in timestamps]

    def add_five_business_days(start: datetime) -> datetime:
        return [
            day
            for day in (start + timedelta(days) for days in range(1, 9))
            if day.weekday() < 5
        ][4]

    assert evaluate_expression(
        spark, dates.format_local_time("x", zone), x=timestamps
    ) == [f"{t:%Y/%m/%d %H:%M:%S}" for t in local_times]
    assert evaluate_expression(
        spark, dates.format_notice_date("x", zone), x=timestamps
    ) == [f"{t:%Y年%m月%d日}" for t in local_times]
    assert evaluate_expression(
        spark, dates.add_business_days("x", 5, zone), x=timestamps
    ) == list(map(add_five_business_days, local_times))


def test_timestamp_literal_rejects_naive_datetime(spark):
    with pytest.raises(ValueError, match="time zone"):
        dates.timestamp_literal(datetime(2025, 9, 15))
