r"""Strict parsers from text to numbers and dates.

Each parser checks the text's shape with a pattern before casting, so Spark's
lenient casts (which accept surrounding blanks, ``1.0d`` or ``Infinity``) never
let a malformed value through, and ``try_`` casts keep ANSI mode from failing
the job on dirty rows. A value that does not parse becomes NULL.

Patterns end in ``\z`` rather than ``$``: in Java regular expressions ``$``
also matches before a final line terminator, which would let ``"12\r"``
pass as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGNED_INT = "^[+-]?[0-9]+\\z"
_DECIMAL_2 = "^-?[0-9]+(\\.[0-9]{1,2})?\\z"
_PLAIN_DECIMAL = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\z"

# Readings written as this value mean "not measured".
MISSING_READING = -9999.0


def parse_int32(text: Column) -> Column:
    """32-bit integer with optional sign and leading zeros, else NULL (overflow included)."""
    return F.when(text.rlike(_SIGNED_INT), text.try_cast("int"))


def parse_int64(text: Column) -> Column:
    """64-bit integer with optional sign, else NULL."""
    return F.when(text.rlike(_SIGNED_INT), text.try_cast("bigint"))


def parse_non_negative_int64(text: Column) -> Column:
    """64-bit integer that is zero or more, else NULL."""
    value = parse_int64(text)
    return F.when(value >= 0, value)


def parse_amount(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Money: optional minus, digits, at most two decimals; exact ``decimal(18,2)``."""
    return F.when(text.rlike(_DECIMAL_2), text.try_cast(f"decimal({precision},{scale})"))


# Decimals that exact sums carry. A sum of amounts has 18 digits before the point.
EXACT_SCALE = 20


def parse_exact_amount(text: Column) -> Column:
    """An amount with any number of decimals as ``decimal(36,20)``; digits beyond the twentieth are rounded."""
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(f"decimal(36,{EXACT_SCALE})"))


def parse_reading(text: Column) -> Column:
    """A measured value as double; NaN, the missing marker and non-numbers become NULL."""
    value = F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))
    return F.when(value != F.lit(MISSING_READING), value)


def parse_date(text: Column, fmt: str) -> Column:
    """A calendar date in ``fmt`` with every field at full width; impossible dates give NULL."""
    shape = "^" + "".join("[0-9]" if ch.isalpha() else _escape(ch) for ch in fmt) + "\\z"
    return F.when(text.rlike(shape), F.try_to_date(text, fmt))


def _escape(ch: str) -> str:
    return "\\" + ch if not ch.isalnum() else ch


DAY_MILLIS = 86_400_000
# The Gregorian calendar repeats after this many days, which are 400 years.
CALENDAR_CYCLE = 146_097


def _utc_day(millis: Column) -> Column:
    """Whole days since 1970 of any 64-bit number of milliseconds."""
    days = F.call_function("div", millis, F.lit(DAY_MILLIS))
    return days - F.when(millis % DAY_MILLIS < 0, 1).otherwise(0)


def _same_day_of_cycle(day: Column) -> Column:
    """The date from 1970 to 2369 with the same month, day and place in the calendar's cycle."""
    return F.date_from_unix_date(F.pmod(day, F.lit(CALENDAR_CYCLE)).cast("int"))


def utc_month_of_millis(millis: Column) -> Column:
    """UTC calendar month of epoch milliseconds, for every 64-bit value."""
    return F.month(_same_day_of_cycle(_utc_day(millis)))


def utc_year_of_millis(millis: Column) -> Column:
    """UTC calendar year of epoch milliseconds, for every 64-bit value."""
    day = _utc_day(millis)
    cycles = F.call_function("div", day - F.pmod(day, F.lit(CALENDAR_CYCLE)), F.lit(CALENDAR_CYCLE))
    return (F.year(_same_day_of_cycle(day)) + 400 * cycles).cast("int")


def utc_date_of_millis(millis: Column) -> Column:
    """UTC calendar date of epoch milliseconds; NULL outside the years 1 to 9999."""
    day = _utc_day(millis)
    return F.when(day.between(-719_162, 2_932_896), F.date_from_unix_date(day.try_cast("int")))


def utc_timestamp_of_millis(millis: Column) -> Column:
    """Timestamp of epoch milliseconds; NULL outside the years 1 to 9999."""
    return F.when(millis.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(millis))
