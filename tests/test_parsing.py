"""Text-to-value parsing of raw feed values."""

from __future__ import annotations

import math

from shelfrank.functions.parsing import parse_finite_float, parse_integer

ID_CASES = [
    ("7", 7),
    (" 007 ", 7),
    ("+5", 5),
    ("-5", -5),
    ("12.0", None),
    ("1.9", None),
    ("1e3", None),
    ("", None),
    (None, None),
    ("abc", None),
    ("u42", None),
    ("0x1F", None),
    ("2147483647", 2147483647),
    ("2147483648", None),
    ("-2147483648", -2147483648),
    ("\t7", None),
]

RATING_CASES = [
    ("5", 5.0),
    (" 3 ", 3.0),
    ("4.5", 4.5),
    ("5.0", 5.0),
    ("-1", -1.0),
    ("10", 10.0),
    (".5", 0.5),
    ("4,5", None),
    ("NaN", None),
    ("Infinity", None),
    ("-Infinity", None),
    ("1e40", None),
    ("abc", None),
    ("", None),
    (None, None),
    ("1.5f", None),
]


def test_parse_integer_32(spark):
    df = spark.createDataFrame([(t,) for t, _ in ID_CASES], "v string")
    got = [r[0] for r in df.select(parse_integer("v")).collect()]
    assert got == [e for _, e in ID_CASES]


def test_parse_integer_64(spark):
    df = spark.createDataFrame([("2147483648",), ("9223372036854775808",), (" -12 ",)], "v string")
    got = [r[0] for r in df.select(parse_integer("v", 64)).collect()]
    assert got == [2147483648, None, -12]


def test_parse_finite_float(spark):
    df = spark.createDataFrame([(t,) for t, _ in RATING_CASES], "v string")
    got = [r[0] for r in df.select(parse_finite_float("v")).collect()]
    for value, (text, expected) in zip(got, RATING_CASES):
        if expected is None:
            assert value is None, text
        else:
            assert value is not None and math.isclose(value, expected), text


def _python_int(text, bits=32):
    import re

    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def test_parse_integer_agrees_with_python_rule(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    texts = st.one_of(
        st.none(),
        st.text(alphabet=" +-0123456789.eE", max_size=12),
        st.integers(min_value=-(2**40), max_value=2**40).map(str),
    )
    batch: list = []

    @settings(max_examples=400, database=None, deadline=None)
    @given(texts)
    def collect(t):
        batch.append(t)

    collect()
    df = spark.createDataFrame([(t,) for t in batch], "v string")
    got = [r[0] for r in df.select(parse_integer("v")).collect()]
    assert got == [_python_int(t) for t in batch]
