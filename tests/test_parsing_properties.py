"""Property checks of the strict time and price parsers against plain Python.

Only ASCII digits count: generated strings may hold other Unicode digits,
which the parsers must reject.
"""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.functions import parse_price, parse_sale_time

PRICE_CHARS = "0123456789.+-e, dfNaInity"
TIME_CHARS = "0123456789-: T/"


def _python_price(text):
    if text is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
        return None
    return float(text)


def _python_time(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        value = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return value if value.year >= 1 else None


prices = st.lists(st.one_of(st.none(), st.text(PRICE_CHARS, max_size=8),
                            st.from_regex(r"\A[+-]?\d{1,6}(\.\d{0,3})?\Z")), min_size=1, max_size=200)
times = st.lists(st.one_of(
    st.none(),
    st.text(TIME_CHARS, max_size=20),
    st.builds(lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
              st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32),
              st.integers(0, 25), st.integers(0, 61), st.integers(0, 61)),
), min_size=1, max_size=200)


@settings(max_examples=15, deadline=None)
@given(prices)
def test_price_parser(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p string")
    got = [r[0] for r in df.select(parse_price("p")).collect()]
    assert got == [_python_price(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(times)
def test_time_parser(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_sale_time("t")).collect()]
    assert got == [_python_time(v) for v in values]
