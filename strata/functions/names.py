"""Patient identity: the name alone, normalized."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces, then lower-case.

    ``trim`` removes only the ASCII space, so tabs, no-break spaces and inner
    spaces stay part of the identity, and ``lower`` applies Unicode case
    mapping.
    """
    return F.lower(F.trim(c))


def fold_spaces(c: Column) -> Column:
    """Remove white space at both ends, and make every run of it inside one space.

    White space is all that Unicode calls so, tab and no-break space included.
    """
    return F.trim(F.regexp_replace(c, r"\p{IsWhite_Space}+", " "))
