"""Table-driven cases for the per-value parsers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.functions.timing import points_value, position_value, stop_duration_s, time_fields, truncated_gap_parts


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


DURATIONS = [
    ("22.213", 22.213),
    ("1:02.345", 62.345),
    ("26:11.504", 1571.504),
    ("9.876", 9.876),
    ("123.456", 123.456),
    ("23", 23.0),
    ("", None),
    ("n/a", None),
    ("1:05:14.123", None),
    (None, None),
    (" 24.5 ", 24.5),
]


def test_stop_durations(spark):
    got = one_col(spark, [v for v, _ in DURATIONS], stop_duration_s)
    assert got == [e for _, e in DURATIONS]


POINTS = [
    ("26 1", 26.0),
    ("19 [ p ]", 19.0),
    ("", 0.0),
    (None, 0.0),
    ("  ", 0.0),
    ("25", 25.0),
    ("12.5", 12.5),
    ("26 12", 26.0),
    ("19 [ a ]", 19.0),
    ("x", None),
]


def test_points(spark):
    assert one_col(spark, [v for v, _ in POINTS], points_value) == [e for _, e in POINTS]


POSITIONS = [
    ("1", "1"),
    ("Ret", "Ret"),
    ("NC", "NC"),
    ("17 1", "17"),
    ("DSQ 2", "DSQ"),
    ("Ret 1", "Ret"),
    ("3 [ a ]", "3"),
    ("", None),
    (None, None),
    (" 17", "17"),
    ("[1]", None),
]


def test_positions(spark):
    assert one_col(spark, [v for v, _ in POSITIONS], position_value) == [e for _, e in POSITIONS]


TIMES = [
    ("1:30:00.000", "clock", 5400000, None, None),
    ("3:27.071", "clock", 207071, None, None),
    ("32:03.897", "clock", 1923897, None, None),
    ("+0.725", "gap", None, 725, None),
    ("+22.457", "gap", None, 22457, None),
    ("+1:05.678", "gap", None, 65678, None),
    ("+1:02:03.456", "gap", None, 3723456, None),
    ("+5.1", "gap", None, 5100, None),
    ("+\u00a05.123", "gap", None, 5123, None),
    ("+1 lap", "lapped", None, None, 1),
    ("+2 Laps", "lapped", None, None, 2),
    ("+1 Lap", "lapped", None, None, 1),
    ("Collapsed wing", "status", None, None, None),
    ("Engine", "status", None, None, None),
    ("", None, None, None, None),
    (None, None, None, None, None),
]


def test_time_classification(spark):
    df = spark.createDataFrame([(t[0],) for t in TIMES], "x string")
    f = time_fields("x")
    rows = df.select(f["time_kind"], f["clock_ms"], f["gap_ms"], f["laps_down"], f["status"]).collect()
    for (raw, kind, clock, gap, laps), r in zip(TIMES, rows):
        assert (r[0], r[1], r[2], r[3]) == (kind, clock, gap, laps), raw
        assert r[4] == (raw.strip() if kind == "status" else None)


@pytest.mark.parametrize(
    "raw,ms,lapped",
    [("+5.123", 5100, False), ("+22.457", 22000, False), ("+1:05.678", 65000, False), ("+1:02:03.456", None, True)],
)
def test_truncated_gaps(spark, raw, ms, lapped):
    df = spark.createDataFrame([(raw,)], "x string")
    cut, as_lapped = truncated_gap_parts(F.col("x"))
    r = df.select(cut, as_lapped).first()
    assert r[1] == lapped
    if not lapped:
        assert r[0] == ms
