"""Lenient parsing rules on made-up odd values."""

import datetime as dt
from decimal import Decimal

import pytest

from starforge.functions.parsing import null_if_token, parse_decimal, parse_wallclock, parse_whole_number


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr("v").alias("o")).collect()[0].o


@pytest.mark.parametrize("text,expected", [
    ("12/31/2010 5:59", dt.datetime(2010, 12, 31, 5, 59)),
    ("1/2/2011 11:59:07", dt.datetime(2011, 1, 2, 11, 59, 7)),
    ("2023-04-30 11:32:10", dt.datetime(2023, 4, 30, 11, 32, 10)),
    ("3/27/2011 1:30", dt.datetime(2011, 3, 27, 1, 30)),
    ("2/29/2023 10:00", None), ("00/00/0000 00:00", None), ("31/12/2023 25:61", None),
    ("2023-4-30 11:32:10", None), ("not a date", None), ("", None), (" 1/2/2011 11:59", None),
    ("1/2/2011 11:59:60", None), ("2011-01-02T11:59:00", None), (None, None),
])
def test_wallclock(spark, text, expected):
    assert _one(spark, parse_wallclock, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("6", Decimal("6.000")), ("-2", Decimal("-2.000")), ("+5", Decimal("5.000")), ("1.5", Decimal("1.500")),
    ("0.7455", Decimal("0.746")), ("2,0", None), ("x", None), ("twelve", None), ("1.", None), (".5", None),
    ("1e5", None), (" 5", None), ("NaN", None), ("1234567890", None),
])
def test_quantity(spark, text, expected):
    assert _one(spark, lambda c: parse_decimal(c, 12, 3), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("17001.0", 17001), ("17001", 17001), ("-1", -1), ("0", 0), ("12346.5", None), ("abc", None),
    ("17001.00", 17001), ("1e3", None), ("99999999999999999999", None),
])
def test_whole_number(spark, text, expected):
    assert _one(spark, parse_whole_number, text) == expected


@pytest.mark.parametrize("text,expected", [("NA", None), ("", None), ("#N/A", None), ("na", "na"),
                                           (" NULL", " NULL"), ("x", "x")])
def test_null_tokens(spark, text, expected):
    assert _one(spark, null_if_token, text) == expected


def _expected_decimal(text: str, precision: int, scale: int):
    import re
    from decimal import ROUND_HALF_UP

    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    value = Decimal(text).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** (precision - scale) else None


def test_decimal_parser_matches_python_decimal(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    texts = st.one_of(
        st.from_regex(r"[+-]?[0-9]{1,10}(\.[0-9]{1,6})?", fullmatch=True),
        st.text(alphabet="0123456789.,-+ eE", max_size=8),
    )
    seen = []

    @settings(max_examples=60, deadline=None)
    @given(texts)
    def collect(text):
        seen.append(text)

    collect()
    df = spark.createDataFrame([(t,) for t in seen], "v string")
    rows = df.select("v", parse_decimal("v", 12, 3).alias("q")).collect()
    for row in rows:
        assert row.q == _expected_decimal(row.v, 12, 3), row.v


def test_text_with_a_final_line_break_is_no_number_or_time(spark):
    row = spark.createDataFrame([("12\n", "1/2/2023 3:04\n", "2023-01-02 03:04:05\n")], "n string, us string, iso string").select(
        parse_decimal("n", 12, 3), parse_whole_number("n"), parse_wallclock("us"), parse_wallclock("iso")).first()
    assert list(row) == [None] * 4
