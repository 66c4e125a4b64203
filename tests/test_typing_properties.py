"""Strict typing against a plain Python reading of the rules, on generated texts."""

from __future__ import annotations

import datetime
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.parsing import parse_date, parse_double, parse_int

BLANKS = " \t\n\r\f\x0b"


def expected_int(text):
    if text is None or not re.fullmatch(rf"[{BLANKS}]*[+-]?[0-9]+[{BLANKS}]*", text):
        return None
    value = int(text.strip(BLANKS))
    return value if -(2**31) <= value < 2**31 else None


def expected_double(text):
    if text is None:
        return None
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text) or text.lower() == "nan":
        return float(text)
    return None


def expected_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return datetime.date(int(text[:4]), int(text[5:7]), int(text[8:]))
    except ValueError:
        return None


pieces = st.sampled_from(["", " ", "\t", "+", "-", "0", "7", "42", "2147483648", ".", "5", "e", "E3", "NaN", "x", ",", "$"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=5).map("".join))
dates = st.one_of(
    texts,
    st.tuples(st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)).map(
        lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"
    ),
    st.tuples(st.integers(2019, 2024), st.integers(1, 12), st.integers(1, 31)).map(lambda t: f"{t[0]}-{t[1]}-{t[2]}"),
)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(texts, texts, dates), min_size=1, max_size=40))
def test_typing_follows_the_rules(spark, values):
    df = spark.createDataFrame(values, "i string, d string, t string")
    rows = df.select(
        "i", "d", "t", parse_int(F.col("i")).alias("pi"), parse_double(F.col("d")).alias("pd"), parse_date(F.col("t")).alias("pt")
    ).collect()
    for r in rows:
        assert same(r["pi"], expected_int(r["i"])), r
        assert same(r["pd"], expected_double(r["d"])), r
        assert same(r["pt"], expected_date(r["t"])), r
