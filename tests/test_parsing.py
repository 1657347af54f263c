"""Lenient conversions of raw text, against a plain statement of the rules."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from petmart.functions import calendar, measures, parsing

INT_CASES = [
    ("12", 12), (" 12 ", 12), ("+7", 7), ("12.7", 12), ("-12.7", -12), (".5", 0), ("5.", 5),
    ("1e2", None), ("2147483648", None), ("-2147483648", -2147483648), ("NaN", None), ("inf", None),
    ("abc", None), ("1,5", None), ("", None), (None, None), ("+", None), (".", None), ("0034", 34),
    ("\t34\n", 34), ("2.5 kg", None), ("$12", None), ("two", None),
]
DOUBLE_CASES = [
    ("12", 12.0), (" 12 ", 12.0), ("+7", 7.0), ("12.7", 12.7), ("-12.7", -12.7), (".5", 0.5),
    ("1e2", 100.0), ("2147483648", 2147483648.0), ("inf", math.inf), ("-Infinity", -math.inf),
    ("INF", math.inf), ("abc", None), ("1,5", None), ("", None), (None, None), ("1d", None),
    ("0x10", None), ("$12.99", None), ("12,50", None), ("4.50", 4.5), ("1.5E+3", 1500.0),
]
DATE_CASES = [
    ("1/2/2021", dt.date(2021, 1, 2)), ("01/02/2021", dt.date(2021, 1, 2)), ("12/31/2021", dt.date(2021, 12, 31)),
    ("2/30/2021", None), ("13/1/2021", None), ("2021-01-02", None), ("", None), ("1/2/21", None),
    ("1/2/2021 x", None), (" 1/2/2021", None), ("1/2/2021 ", None), ("0/5/2022", None),
    ("4/31/2023", None), ("unknown", None), (None, None), ("2/29/2024", dt.date(2024, 2, 29)),
]


def _convert(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


def test_parse_int(spark):
    got = _convert(spark, [v for v, _ in INT_CASES], parsing.parse_int)
    assert got == [e for _, e in INT_CASES]


def test_parse_double(spark):
    got = _convert(spark, [v for v, _ in DOUBLE_CASES], parsing.parse_double)
    assert got == [e for _, e in DOUBLE_CASES]
    nan = _convert(spark, ["NaN", "nan", " NaN ", "-NaN", "+NaN ", "nAn"], parsing.parse_double)
    assert all(math.isnan(x) for x in nan)
    assert _convert(spark, ["-nan", "+NAN", "--NaN", "- NaN"], parsing.parse_double) == [None] * 4


def test_parse_date(spark):
    got = _convert(spark, [v for v, _ in DATE_CASES], parsing.parse_date)
    assert got == [e for _, e in DATE_CASES]


def _int_rule(s):
    """The int rule written out in Python."""
    if s is None:
        return None
    m = re.fullmatch(r"\s*([+-]?)(\d+\.?\d*|\.\d+)\s*", s)
    if not m:
        return None
    whole = m.group(2).split(".")[0] or "0"
    value = int(whole) * (-1 if m.group(1) == "-" else 1)
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(
    st.text(alphabet="0123456789+-. e,", max_size=8),
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.decimals(allow_nan=False, allow_infinity=False, places=3).map(str),
), min_size=1, max_size=20))
def test_parse_int_matches_rule(spark, values):
    assert _convert(spark, values, parsing.parse_int) == [_int_rule(v) for v in values]


def test_calendar(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 2),), (dt.date(2021, 12, 31),), (None,)], "d date")
    rows = df.select(
        calendar.date_key("d"), calendar.day_of_week("d"), *calendar.date_parts("d")
    ).collect()
    assert [tuple(r) for r in rows] == [
        (20210102, "Sat", 2021, 1, 1, 2),
        (20211231, "Fri", 2021, 4, 12, 31),
        (None, None, None, None, None, None),
    ]


def test_money_rounding_is_exact_half_up(spark):
    df = spark.createDataFrame([(10.0,), (5.01,), (None,), (float("nan"),), (float("inf"),)], "x double")
    row = df.agg(
        measures.round_half_up(F.sum(measures.exact_amount("x"))).alias("total"),
        measures.rounded_mean(F.sum(measures.exact_amount("x")), F.count(measures.exact_amount("x"))).alias("mean"),
    ).first()
    assert (row.total, row.mean) == (15.01, 7.51)
    halves = spark.createDataFrame([(2.675,), (-2.675,), (0.125,)], "x double")
    got = [r[0] for r in halves.select(measures.round_half_up(measures.exact_amount("x"))).collect()]
    assert got == [2.68, -2.68, 0.13]


def test_full_name(spark):
    df = spark.createDataFrame([("Ann", "Lee"), ("Ann", None), (None, None), (" A ", "B")], "a string, b string")
    assert [r[0] for r in df.select(measures.full_name("a", "b")).collect()] == ["Ann Lee", "Ann", "", " A  B"]


def test_amounts_beyond_decimals_still_count(spark):
    from petmart.operators.aggregate import merge_partial_sales, partial_sales, total_amount

    rows = [("a", 1e21), ("a", 5.0), ("b", 9e19), ("b", 9e19), ("c", 0.1), ("c", 0.2), ("c", float("nan")), ("d", None)]
    sales = spark.createDataFrame(rows, "k string, sale_total_price double").selectExpr("*", "1 as sale_quantity", "rand() as r")
    merged = merge_partial_sales(partial_sales(sales, ["k", "r"]), ["k"])
    assert {r[0]: r[1] for r in merged.select("k", total_amount()).collect()} == {"a": 1e21, "b": 1.8e20, "c": 0.3, "d": None}
