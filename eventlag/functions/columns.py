"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it stays inside whole-stage code generation and never calls
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of raw text fields: space, tab, newline,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

# A plain decimal number: optional sign, digits, optional point followed by
# digits. No thousands separators, exponents, NaN or infinity.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def timestamp_text(c: str | Column) -> Column:
    """A zone-less timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, whatever the session's time zone."""
    text = col_of(c).cast("timestamp_ntz").cast("string")
    return F.rpad(F.concat(text, F.when(F.contains(text, F.lit(".")), "").otherwise(".")), 26, "0")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Text with surrounding white space removed (null stays null)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def normalise_symbol(c: str | Column) -> Column:
    """Trimmed, upper-cased symbol; null when nothing is left."""
    s = F.upper(strip(c))
    return F.when(s != F.lit(""), s)


def plain_decimal(c: str | Column) -> Column:
    """Parse text as a plain decimal number, or null when it is not one."""
    s = strip(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(F.to_date(col_of(c)), "month")


def months_between_calendar(start: str | Column, end: str | Column) -> Column:
    """Whole calendar months from ``start`` to ``end``, ignoring the day."""
    s, e = col_of(start), col_of(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("int")


def pct_diff(value: str | Column, base: str | Column) -> Column:
    """(value - base) / base * 100; null when base is 0 or either side is null."""
    v, b = col_of(value), col_of(base)
    return F.try_divide(v - b, b) * F.lit(100.0)


def month_label(c: str | Column) -> Column:
    """Date as ``yyyy-MM`` text."""
    return F.date_format(col_of(c), "yyyy-MM")
