"""Column expressions for issue rates, numeric parsing and number formatting."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopwarden.functions import ColumnLike, column

_RATE_SCALE = 1e6

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def issue_rate(issues: ColumnLike, delivered: ColumnLike) -> Column:
    """Compute issues per delivered line, rounded half-up to six decimal places; null if nothing was delivered.

    Scaling before dividing keeps ties such as 41/640 exact without decimal arithmetic.
    """
    scaled = F.try_divide(column(issues) * _RATE_SCALE, delivered)
    return (scaled + F.signum(scaled) * 0.5).try_cast("bigint") / _RATE_SCALE


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, column(value))


def _exact_integer_digits(magnitude: Column) -> Column:
    """Return the exact digits of a large integral double, or null from 2^124 upwards.

    The value is computed as its 62 leading bits times a power of two.
    """
    scale = F.pow(2, F.greatest(F.floor(F.log2(magnitude)) - 61, F.lit(0)))
    significand, power = (
        factor.try_cast("bigint").cast("decimal(19,0)")
        for factor in (magnitude / scale, scale)
    )
    return F.when(magnitude < 2.0**124, (significand * power).cast("string"))


def format_two_decimals(value: Column) -> Column:
    """Format the exact value of a double with two decimal places, rounding ties away from zero.

    `format_number` also uses the exact value, but rounds half to even. The only doubles that are ties are
    odd multiples of 1/8, so those are shifted just past the tie first. It also emits only 17 significant
    digits, so large values (up to 37 digits) have their integer and fractional parts formatted separately.
    """

    def format_half_up(number: Column) -> Column:
        tie_offset = F.when(
            F.abs(number) * 8 % 2 == 1, F.signum(number) / 256
        ).otherwise(0.0)
        return F.call_function("format_number", number + tie_offset, F.lit("0.00"))

    fraction = F.abs(value) % 1
    sign = F.when(value < 0, "-").otherwise("")
    large_str = F.concat(
        sign,
        _exact_integer_digits(F.abs(value) - fraction),
        F.right(format_half_up(fraction), F.lit(3)),
    )
    return F.coalesce(F.when(F.abs(value) >= 2.0**45, large_str), format_half_up(value))


def format_percent(rate: ColumnLike) -> Column:
    """Format a fraction as a percentage such as '4.25%'. Null and non-finite values become '0.00%'."""
    return F.concat(
        format_two_decimals(F.coalesce(finite_or_null(column(rate) * 100), F.lit(0.0))),
        F.lit("%"),
    )


def format_rate(rate: ColumnLike) -> Column:
    """Format a rate with up to six decimal places. A cast would use scientific notation for small rates."""
    return F.call_function("format_number", column(rate), F.lit("0.######"))


def plain_decimal(cell: ColumnLike, otherwise: float | None = 0.0) -> Column:
    """Parse an ASCII decimal such as '-0.04', falling back to `otherwise`."""
    cell = column(cell)
    return F.when(
        cell.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), cell.try_cast("double")
    ).otherwise(otherwise)


def plain_integer(cell: ColumnLike, otherwise: int | None = 0) -> Column:
    """Parse an ASCII integer that fits in 64 bits, falling back to `otherwise`."""
    cell = column(cell)
    return F.coalesce(
        F.when(cell.rlike(r"\A-?[0-9]+\z"), cell.try_cast("bigint")), F.lit(otherwise)
    )


def written_double(cell: ColumnLike) -> Column:
    """Parse a double in decimal or scientific notation, including Infinity and NaN. Returns null otherwise."""
    cell = column(cell)
    return F.when(
        cell.rlike(r"\A(-?([0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?|Infinity)|NaN)\z"),
        cell.try_cast("double"),
    )
