"""Column expressions shared by the operators (all JVM-side built-ins)."""

from strata.functions.money import exact_mean, exact_sum, rounded_mean, rounded_sum
from strata.functions.names import normalize_name
from strata.functions.parsing import parse_date, parse_double, parse_int, parse_text
from strata.functions.keys import format_key, key_number

__all__ = [
    "exact_mean",
    "exact_sum",
    "format_key",
    "key_number",
    "normalize_name",
    "parse_date",
    "parse_double",
    "parse_int",
    "parse_text",
    "rounded_mean",
    "rounded_sum",
]
