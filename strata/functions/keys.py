"""Readable patient keys: ``P`` followed by a number, at least five digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_PATTERN = r"^P([0-9]{5,})\z"


def format_key(number: Column) -> Column:
    """``P00001`` .. ``P99999``, then wider (``P100000``) without truncation."""
    return F.format_string("P%05d", number.cast("long"))


def key_number(key: Column) -> Column:
    """The number of a well-formed key, or NULL for a malformed one."""
    digits = F.regexp_extract(key, KEY_PATTERN, 1)
    return F.when(key.rlike(KEY_PATTERN), digits.try_cast("long"))
