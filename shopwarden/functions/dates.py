"""Reporting weeks and the desk's local time. Nothing here depends on the session's time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopwarden.functions import ColumnLike, column

WEEK = timedelta(days=7)

# How a date is written in a notice.
NOTICE_DATE_FORMAT = "yyyy年MM月dd日"


def report_monday(run_date: date) -> date:
    """The Monday that a run reports on: the one on or before it, except that a Sunday looks one day ahead."""
    return run_date - timedelta(days=run_date.isoweekday() % 7 - 1)


def report_monday_column(run_date: ColumnLike) -> Column:
    """`report_monday` for a column of dates."""
    return week_monday(F.date_add(run_date, 1))


def week_monday(day: ColumnLike) -> Column:
    """The Monday on or before a date."""
    return F.trunc(day, "week")


def is_monday(day: ColumnLike) -> Column:
    return F.weekday(day) == 0


def week_number(monday: ColumnLike, start_date: date) -> Column:
    """1 for the week that holds `start_date`, counting on in both directions."""
    return F.floor(F.datediff(monday, week_monday(F.lit(start_date))) / 7) + 1


def week_label(monday: ColumnLike, start_date: date) -> Column:
    return F.concat(F.lit("Week "), week_number(monday, start_date).cast("string"))


def period_label(monday: ColumnLike) -> Column:
    """The completed week that a Monday's report speaks about."""
    return F.concat(
        F.date_sub(monday, 7).cast("string"),
        F.lit(" to "),
        F.date_sub(monday, 1).cast("string"),
    )


def timestamp_literal(moment: datetime) -> Column:
    """A timestamp literal. A time without a zone would mean something else on every machine."""
    if moment.tzinfo is None:
        raise ValueError(f"{moment} has no time zone")
    return F.lit(moment)


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_local_timestamp(moment: ColumnLike, zone: str) -> Column:
    """What a clock in `zone` shows at an instant, as a timestamp without zone."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(F.from_utc_timestamp(moment, zone)), _epoch()
    )


def local_date(moment: ColumnLike, zone: str) -> Column:
    return to_local_timestamp(moment, zone).cast("date")


def local_week(moment: ColumnLike, zone: str) -> Column:
    return week_monday(local_date(moment, zone))


def format_local_time(moment: ColumnLike, zone: str) -> Column:
    """An instant as local yyyy/MM/dd HH:mm:ss."""
    return F.translate(
        F.substring_index(to_local_timestamp(moment, zone).cast("string"), ".", 1),
        "-",
        "/",
    )


def parse_local_time(text: ColumnLike, zone: str) -> Column:
    """The instant that `local_time_text` stands for; null for any other text, or a time that does not exist."""
    is_well_formed = column(text).rlike(
        r"\A[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
    )
    clock = F.when(
        is_well_formed, F.translate(text, "/", "-").try_cast("timestamp_ntz")
    )
    return F.to_utc_timestamp(
        F.timestamp_seconds(F.timestamp_diff("SECOND", _epoch(), clock)), zone
    )


def format_notice_date(moment: ColumnLike, zone: str) -> Column:
    return F.date_format(local_date(moment, zone), NOTICE_DATE_FORMAT)


def add_hours(moment: ColumnLike, hours: int) -> Column:
    return F.timestamp_micros(F.unix_micros(moment) + hours * 3_600_000_000)


def seconds_between(earlier: ColumnLike, later: ColumnLike) -> Column:
    """Elapsed whole seconds, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000)


def add_business_days(moment: ColumnLike, days: int, zone: str) -> Column:
    """The same local clock time on the given Monday-to-Friday day after an instant's local date."""
    weekday = F.weekday(local_date(moment, zone))
    # Counting from a weekend gives the same day as counting from the Friday before it.
    position = F.least(weekday, F.lit(4)) + days
    calendar_days = F.floor(position / 5) * 7 + position % 5 - weekday
    shown = (
        F.unix_micros(F.from_utc_timestamp(column(moment), zone))
        + calendar_days * 86_400_000_000
    )
    return F.to_utc_timestamp(F.timestamp_micros(shown), zone)
