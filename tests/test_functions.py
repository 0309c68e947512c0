"""Column helpers against plain-Python definitions of the same rules."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from vidpulse.functions.numeric import engagement_rate, parse_count, pct_change, round_exact
from vidpulse.functions.text import (normalize_keyword, normalize_region, parse_time,
                                     utc_iso_text, utc_seconds_text)


def _round_col(spark, values, digits):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    return [r.r for r in df.select(round_exact("x", digits).alias("r")).collect()]


def test_round_exact_known_ties(spark):
    assert _round_col(spark, [2.675, 0.125, 0.375, -2.675, 1.005, 2.5], 2) == \
        [round(v, 2) for v in [2.675, 0.125, 0.375, -2.675, 1.005, 2.5]]
    assert _round_col(spark, [0.0005, 0.0015, 1.2345], 3) == [round(v, 3) for v in [0.0005, 0.0015, 1.2345]]


_ties = st.builds(lambda k, d: k / d, st.integers(-10**7, 10**7), st.sampled_from([200, 2000, 8, 16, 40, 400]))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(_ties, st.floats(-1e6, 1e6, allow_nan=False)), min_size=50, max_size=200))
def test_round_exact_matches_python(spark, values):
    for digits in (2, 3):
        got = _round_col(spark, values, digits)
        assert got == [round(v, digits) + 0.0 for v in values]
        assert not any(math.copysign(1.0, g) < 0 and g == 0 for g in got)


def test_pct_change_rules(spark):
    cases = [(5, 0), (5, None), (5, -10), (150, 100), (12, 10), (1, 3), (-5, 7)]
    want = [0.0, 0.0, -150.0, 50.0, 20.0, -66.67, -171.43]
    df = spark.createDataFrame(cases, "now bigint, prev bigint")
    got = [r.p for r in df.select(pct_change("now", "prev").alias("p")).collect()]
    assert got == want


def test_engagement_rate(spark):
    cases = [(3, 1, 0), (0, 5, 1), (-4, 1, 1), (1237, 33, 1), (100, 200, 0)]
    df = spark.createDataFrame(cases, "v bigint, l bigint, c bigint")
    got = [(r.r2, r.r3) for r in df.select(engagement_rate("v", "l", "c", 2).alias("r2"),
                                           engagement_rate("v", "l", "c", 3).alias("r3")).collect()]
    want = [((round((lk + c) / v * 100, 2), round((lk + c) / v * 100, 3)) if v > 0 else (0.0, 0.0))
            for v, lk, c in cases]
    assert got == want
    assert got[0] == (33.33, 33.333)


def test_parse_count(spark):
    texts = ["12.7", "-12.7", "1e3", "n/a", None, "", " 42 ", "31.0e3", "+7", "9223372036854775807",
             "\t5\n", "1.2.3", "NaN", "Infinity", "0x10", "4051.1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(parse_count("t").alias("n")).collect()]
    assert got == [12, -12, 1000, 0, 0, 0, 42, 31000, 7, 9223372036854775807, 5, 0, 0, 0, 0, 4051100]


def test_parse_time_shapes(spark):
    texts = ["2025-01-01 10:00:00", "2025-01-01T10:00:00.123456", "2025-01-01T10:00:00.5+00:00",
             "2025-01-01T10:00:00Z", "2025-13-45 10:00:00", "01/02/2025", "2025-01-01",
             "10:00:00", " 2025-01-01 10:00:00", "not a date", None, "",
             "2025-01-01T10:00:00.1234567"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_time("t").alias("ts"), parse_time("t", True).alias("sec")).collect()
    want = [dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 1, 10, 0, 0, 123456),
            dt.datetime(2025, 1, 1, 10, 0, 0, 500000), dt.datetime(2025, 1, 1, 10)] + [None] * 9
    assert [r.ts for r in rows] == want
    assert [r.sec for r in rows] == [dt.datetime(2025, 1, 1, 10)] + [None] * 12


def test_labels(spark):
    # Keywords as typed, made up for the test: padding, tab, case, accents in both forms.
    kws = [" Spark ", "\tCAFÉ\n", "café", None, "", "Two  Words", " x "]
    df = spark.createDataFrame([(k, k) for k in kws], "k string, r string")
    rows = df.select(normalize_keyword("k").alias("k"), normalize_region("r").alias("r")).collect()
    assert [r.k for r in rows] == ["spark", "café", "café", None, "", "two  words", "x"]
    assert [r.r for r in rows][:2] == ["SPARK", "CAFÉ"]
    again = spark.createDataFrame([(r.k,) for r in rows], "k string").select(normalize_keyword("k").alias("k"))
    assert [r.k for r in again.collect()] == [r.k for r in rows]


def test_utc_time_texts(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 8, 1, 19, 9, 54, 617230, tzinfo=dt.timezone.utc),),
                                (dt.datetime(2025, 8, 1, 19, 9, 54, tzinfo=dt.timezone.utc),)],
                               "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = df.select(utc_iso_text("t").alias("iso"), utc_seconds_text("t").alias("sec")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.iso for r in rows] == ["2025-08-01T19:09:54.617230+00:00", "2025-08-01T19:09:54+00:00"]
    assert [r.sec for r in rows] == ["2025-08-01 19:09:54", "2025-08-01 19:09:54"]


_WS_CHARS = "\t\n\x0b\x0c\r \x85\xa0 　"


def _python_count(text):
    """The counter rule written out in Python."""
    import re as _re

    if text is None:
        return 0
    t = text.strip(_WS_CHARS)
    if _re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
        return v if -2**63 <= v < 2**63 else 0
    if _re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        v = float(t)
        if v != v or abs(v) >= 2**63:
            return 0
        return int(v)
    return 0


_counter_text = st.one_of(
    st.none(),
    st.integers(-10**12, 10**12).map(str),
    st.floats(-1e9, 1e9, allow_nan=False).map(repr),
    st.builds(lambda a, b: f"{a}e{b}", st.integers(-999, 999), st.integers(-5, 5)),
    st.builds(lambda pad, v: pad + str(v) + pad, st.sampled_from(list(_WS_CHARS) + [""]), st.integers(0, 10**6)),
    st.sampled_from(["", "n/a", "12.0", "-12.7", "1e3", "1.2.3", "NaN", "inf", "+7", "٣", "0x10"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(_counter_text, min_size=20, max_size=80))
def test_parse_count_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(parse_count("t").alias("n")).collect()]
    assert got == [_python_count(t) for t in texts]


def _python_time(text):
    import re as _re

    if text is None or not _re.fullmatch(
            r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00)?", text):
        return None
    body = _re.sub(r"(Z|\+00:00)$", "", text).replace("T", " ")
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in body else "%Y-%m-%d %H:%M:%S"
    try:
        return dt.datetime.strptime(body, fmt)
    except ValueError:
        return None


_time_text = st.one_of(
    st.none(),
    st.builds(lambda y, mo, d, h, mi, s, sep, frac, off: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{off}",
              st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 24),
              st.integers(0, 60), st.integers(0, 60), st.sampled_from([" ", "T", "_"]),
              st.sampled_from(["", ".5", ".123456", ".1234567", "."]),
              st.sampled_from(["", "Z", "+00:00", "+01:00", " "])),
    st.sampled_from(["not a date", "", "01/02/2025", "2025-01-01", "10:00:00"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(_time_text, min_size=20, max_size=80))
def test_parse_time_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_time("t").alias("ts")).collect()]
    assert got == [_python_time(t) for t in texts]
