"""Exact arithmetic helpers: rounding, safe division and integer division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(value: str | Column, scale: int, precision: int | None = None) -> Column:
    """Round half away from zero; optionally fix the decimal type of the result."""
    r = F.round(_col(value), scale)
    return r.cast(DecimalType(precision, scale)) if precision else r


def line_amount(quantity: str | Column, unit_price: str | Column) -> Column:
    """Exact `quantity x unit_price` as a decimal, never rounded."""
    return _col(quantity).cast(DecimalType(10, 0)) * _col(unit_price)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """`numerator / denominator` as a double; NULL for a NULL or zero divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def int_div(numerator: str, denominator: str) -> Column:
    """Integer division that truncates toward zero; NULL when the divisor is 0.

    Both arguments are SQL expressions (usually column names). SQL `div` is
    exact on longs, unlike a double quotient cast back to an integer.
    """
    return F.expr(f"CASE WHEN ({denominator}) <> 0 THEN ({numerator}) div ({denominator}) END")


def hour_boundaries(start: str | Column, end: str | Column) -> Column:
    """Number of UTC hour boundaries crossed from `start` to `end` (10:59 to 11:01 is 1).

    Computed on epoch microseconds, so the session time zone (which may be
    offset by a fraction of an hour) does not move the boundaries.
    """
    hour = F.lit(3_600_000_000)

    def whole_hours(ts: Column) -> Column:
        micros = F.unix_micros(ts)
        return ((micros - F.pmod(micros, hour)) / hour).cast("long")

    return whole_hours(_col(end)) - whole_hours(_col(start))


def whole_dollars(amount: str | Column) -> Column:
    """`$1,234,567` text of an amount rounded half away from zero; sign before `$`."""
    a = F.round(_col(amount), 0)
    digits = F.format_number(F.abs(a), 0)
    return F.concat(F.when(a < 0, F.lit("-")).otherwise(F.lit("")), F.lit("$"), digits)


def rounded_quotient(numerator: str, denominator: str, scale: int, precision: int = 38) -> Column:
    """Exact `numerator / denominator` rounded half away from zero to `scale` places.

    `numerator` is a decimal expression and `denominator` a positive count, both
    given as SQL expressions. The quotient is formed in whole units of
    10^-scale with exact decimal integer division, so no intermediate rounding
    can move a value across a half-way point. NULL when the divisor is 0 or NULL.
    """
    unit = 10 ** scale
    scaled = f"CAST(abs({numerator}) * {unit} AS DECIMAL(38,0))"
    # `div` would give a 64-bit number, so the remainder is taken off before an exact decimal division.
    doubled, divisor = f"(2 * {scaled} + ({denominator}))", f"CAST(2 * ({denominator}) AS DECIMAL(20,0))"
    magnitude = f"CAST(({doubled} - {doubled} % {divisor}) / {divisor} AS DECIMAL(38,0))"
    signed = f"CASE WHEN ({numerator}) < 0 THEN -{magnitude} ELSE {magnitude} END"
    return F.expr(
        f"CASE WHEN ({denominator}) <> 0 THEN CAST({signed} AS DECIMAL(38,0)) / {unit} END"
    ).cast(DecimalType(precision, scale))
