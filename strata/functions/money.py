"""Exact sums and means, rounded half up to a fixed number of decimals.

Summing doubles makes the last cent depend on the order in which partial sums
meet, and rounding a double mean rounds the binary value, not the decimal one
(1.005 would become 1.0).  Values are therefore summed as decimals of the
value's shortest decimal text, and means are taken by exact decimal division
before rounding.  The result is the same whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 20 integer and 18 fractional digits: room for sums of 10^11 amounts of 10^9.
MONEY_TYPE = "decimal(38,18)"
# Whole numbers (ages) are summed as 20-digit decimals so that their mean keeps
# 18 fractional digits through the division.
COUNT_TYPE = "decimal(20,0)"


def _as_decimal(value: Column, exact_type: str) -> Column:
    return value.try_cast(exact_type)


def _if_exact(value: Column, exact_type: str, exact: Column, inexact: Column) -> Column:
    """``exact`` as double if every amount and their sum fit the decimal type, else ``inexact``.

    NaN isn't an amount.  So an amount too large for decimals, or an infinite one, is
    summed in double precision with the others instead of being left out.
    """
    amounts = F.when(~F.isnan(value.cast("double")), value.cast("double"))
    as_decimal = _as_decimal(value, exact_type)
    fits = (F.count(as_decimal) == F.count(amounts)) & F.try_sum(as_decimal).try_cast(exact_type).isNotNull()
    return F.when(fits, exact.cast("double")).otherwise(inexact)


def exact_sum(value: Column, exact_type: str = MONEY_TYPE) -> Column:
    """Aggregate: decimal sum of the non-NULL values (NULL if none, or if it doesn't fit)."""
    return F.try_sum(_as_decimal(value, exact_type))


def _decimal_mean(value: Column, exact_type: str) -> Column:
    as_decimal = _as_decimal(value, exact_type)
    n = F.count(as_decimal)
    # Casting the sum back to its input type keeps the quotient at 18 decimals.
    return F.when(n > 0, F.try_sum(as_decimal).try_cast(exact_type) / n.cast(COUNT_TYPE))


def _double(value: Column, aggregate) -> Column:
    return aggregate(F.when(~F.isnan(value.cast("double")), value.cast("double")))


def exact_mean(value: Column, exact_type: str = MONEY_TYPE) -> Column:
    """Aggregate: exact mean of the non-NULL values as double (NULL if none)."""
    return _if_exact(value, exact_type, _decimal_mean(value, exact_type), _double(value, F.avg))


def rounded_sum(value: Column, scale: int = 2, exact_type: str = MONEY_TYPE) -> Column:
    """Aggregate: exact sum rounded half up, as double."""
    return _if_exact(value, exact_type, F.round(exact_sum(value, exact_type), scale), _double(value, F.sum))


def rounded_mean(value: Column, scale: int = 2, exact_type: str = MONEY_TYPE) -> Column:
    """Aggregate: exact mean rounded half up, as double."""
    return _if_exact(value, exact_type, F.round(_decimal_mean(value, exact_type), scale), _double(value, F.avg))


def rounded_int_mean(value: Column, scale: int = 2) -> Column:
    """Aggregate: exact mean of whole numbers rounded half up, as double."""
    return rounded_mean(value, scale, COUNT_TYPE)
