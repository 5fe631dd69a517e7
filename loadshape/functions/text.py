"""Column expressions for validating and parsing untyped text fields.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation and never leaves the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as the exports write it: optional sign, digits with at most
# one point, a leading point allowed ('.5'), a trailing point allowed ('5.').
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# A non-negative integer, zero padding allowed ('075').
UNSIGNED_INT_PATTERN = r"^[0-9]+$"
# A calendar date as written in the raw export.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Hours and minutes at the start of the time text; the rest is ignored.
HH_MM_PATTERN = r"^([0-9]{2}):([0-9]{2})"


# White space removed around fields and lines: blank, tab, line feed, carriage
# return, vertical tab and form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space of any kind, carriage returns included."""
    return F.trim(c, F.lit(WHITE_SPACE))


def all_digits(c: Column) -> Column:
    """True when every character is 0-9 (a cheap test without a regex)."""
    return F.translate(c, "0123456789", "") == ""


def fixed_digits(c: Column, width: int) -> Column:
    """True when ``c`` is exactly ``width`` digits."""
    return (F.length(c) == width) & all_digits(c)


def iso_date(c: Column) -> Column:
    """The date of a ``yyyy-MM-dd`` text, or null when the layout is wrong or
    the date does not exist (2013-02-30)."""
    layout = (F.length(c) == 10) & (F.translate(c, "0123456789", "") == "--") & (F.substring(c, 5, 1) == "-") & (F.substring(c, 8, 1) == "-")
    return F.when(layout, c.try_cast("date"))


def is_decimal(c: Column) -> Column:
    return c.rlike(DECIMAL_PATTERN)


def is_unsigned_int(c: Column) -> Column:
    return c.rlike(UNSIGNED_INT_PATTERN)


def parse_double(c: Column) -> Column:
    """The value of a decimal text, or null when it is not one."""
    return F.when(is_decimal(c), c.try_cast("double"))


def parse_int(c: Column) -> Column:
    """The value of an unsigned (possibly zero-padded) integer text, or null."""
    return F.when(is_unsigned_int(c), c.try_cast("int"))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """The date of integer year, month and day, or null when they do not form a
    real calendar date (month 13, 30 February, ...)."""
    in_range = year.between(1, 9999) & month.between(1, 12) & day.between(1, 31)
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(in_range, text.try_cast("date"))


def split_fields(c: Column, sep: str = ",") -> Column:
    """Split a line into its fields; ``-1`` keeps trailing empty fields so a
    line with an extra comma has the wrong field count."""
    return F.split(c, sep, -1)
