"""Strict typing of raw text columns.

A value is typed only when its whole text has the expected shape; anything
else becomes NULL instead of failing the job or being half-parsed.  The shape
is checked with a regular expression and the conversion uses the ``try_``
forms, so out-of-range numbers and impossible calendar days are NULL too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end with \z: a dollar sign would also match before a final line break.
# Optional sign and decimal digits, possibly with surrounding blanks.
INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# Plain decimal number with optional sign and exponent, or NaN.
DOUBLE_PATTERN = r"^(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan))\z"
# Four-digit year, two-digit month, two-digit day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_text(c: Column) -> Column:
    """Text columns are kept exactly as read."""
    return c


def parse_int(c: Column) -> Column:
    """Whole number text to int; NULL for anything else or out of int range.

    Once the shape is checked, the cast itself strips the surrounding blanks.
    """
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_double(c: Column) -> Column:
    """Plain decimal text (or NaN) to double; NULL for currency, units or words."""
    return F.when(c.rlike(DOUBLE_PATTERN), c.try_cast("double"))


def parse_date(c: Column) -> Column:
    """``yyyy-MM-dd`` naming a real calendar day to date; NULL otherwise.

    With the shape fixed by the pattern, the plain cast reads exactly that
    form and gives NULL for impossible days such as 2023-02-29.
    """
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


PARSERS = {
    "text": parse_text,
    "int": parse_int,
    "double": parse_double,
    "date": parse_date,
}
