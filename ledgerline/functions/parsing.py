"""Strict conversions of raw landed text into typed columns.

Every function returns a Column expression built from Spark built-ins, so the
work stays inside whole-stage code generation. A value that does not match the
expected shape becomes NULL; nothing raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Shapes accepted for landed text: a padded ISO date, a signed whole number,
# and a signed decimal with an optional fractional part.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text: str | Column) -> Column:
    """`yyyy-MM-dd` text naming a real calendar date, else NULL.

    Unpadded parts (`2023-4-7`), impossible days (`2023-02-30`), blanks and
    surrounding spaces all give NULL.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def strict_int(text: str | Column) -> Column:
    """Signed whole number inside int range after trimming spaces, else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("int"))


def strict_decimal(text: str | Column, precision: int = 18, scale: int = 4) -> Column:
    """Signed decimal text rounded half away from zero to `scale` places.

    The string-to-decimal cast rounds half up on the magnitude, which is half
    away from zero; a value that does not fit `decimal(precision, scale)` is NULL.
    """
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(DecimalType(precision, scale)))


def trim_upper(text: str | Column) -> Column:
    """Remove ASCII spaces at both ends and upper-case.

    Only the space character is trimmed, so a trailing tab or no-break space
    stays part of the value.
    """
    return F.upper(F.trim(_col(text)))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    day = F.lit(86_400_000_000)
    whole_days = (micros - F.pmod(micros, day)) / day
    return F.date_from_unix_date(whole_days.cast("int"))


def batch_day_start(batch_id: str | Column, prefix_len: int = 1) -> Column:
    """00:00 UTC of the `yyyyMMdd` day carried by a batch id such as `B20240108`."""
    digits = F.substring(_col(batch_id), prefix_len + 1, 8)
    day = F.try_to_date(digits, "yyyyMMdd")
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(86_400_000_000))
