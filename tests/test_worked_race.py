"""One small race computed by hand, end to end through cleaning and the merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitwall.operators.pitstops import attach_driver_numbers, summarize_stops
from pitwall.operators.reconcile import merge_races, merged_race_details, paired_races, unmatched_pit_races, unmatched_result_races
from pitwall.functions.timing import stop_duration_s

RESULTS = [
    # row_idx, pos, no, laps, time, points
    (1, "1", "1", "50", "1:30:00.000", "26 1"),
    (2, "2", "7", "50", "+5.123", "18"),
    (3, "3", "9", "50", "+1:05.678", "15"),
    (4, "4 2", "12", "49", "+1 lap", "12"),
    (5, "Ret", "20", "10", "Engine", ""),
]
STOPS = [("ada", "22.000"), ("ada", "24.000"), ("bo", "21.500"), ("bo", ""), ("bo", "1:02.500"),
         ("di", "23.250"), ("ed", ""), ("zed", "20.000")]
DRIVERS = [("ada", 33), ("bo", 7), ("cy", 9), ("di", 12), ("ed", 20)]


def build(spark):
    res = spark.createDataFrame(
        [("f", 2022, 1, i, p, n, l, t, pt) for i, p, n, l, t, pt in RESULTS]
        + [("f", 2022, 9, 1, "1", "5", "3", "1:00:00.000", "25")],
        "series string, season int, round int, row_idx int, pos_raw string, no_raw string, "
        "laps_raw string, time_raw string, points_raw string",
    )
    stops = spark.createDataFrame(
        [("f", 2022, 1, d, x) for d, x in STOPS] + [("f", 2022, 5, "ada", "22.0")],
        "series string, season int, round int, driver_id string, duration_raw string",
    ).withColumn("duration_s", stop_duration_s("duration_raw"))
    drivers = spark.createDataFrame(DRIVERS, "driver_id string, driver_number int")
    rules = spark.createDataFrame(
        [("ada", 2022, 1, dt.datetime(2023, 1, 1))], "driver_id string, from_season int, driver_number int, recorded_at timestamp"
    )
    summary = attach_driver_numbers(summarize_stops(stops), drivers)
    return res, summary, rules


def test_merged_rows(spark):
    res, summary, rules = build(spark)
    got = {r["driver_id"]: r for r in merge_races(summary, res, rules).filter(F.col("round") == 1).collect()}
    assert set(got) == {"ada", "bo", "di", "ed"}
    assert (got["ada"]["driver_number"], got["ada"]["n_pitstops"], got["ada"]["median_pit_s"]) == (1, 2, 23.0)
    assert (got["bo"]["n_pitstops"], got["bo"]["median_pit_s"], got["bo"]["time_s"]) == (3, 42.0, 5405.123)
    assert (got["di"]["position"], got["di"]["time_s"], got["di"]["time_kind"]) == ("4", 5465.678, "lapped")
    assert (got["ed"]["median_pit_s"], got["ed"]["time_s"], got["ed"]["status"], got["ed"]["points"]) == (
        None, None, "Engine", 0.0)
    assert got["ada"]["time_s"] == 5400.0 and got["ada"]["points"] == 26.0


def test_truncated_gaps_in_merge(spark):
    res, summary, rules = build(spark)
    got = {r["driver_id"]: r["time_s"] for r in merge_races(summary, res, rules, truncate_gaps=True)
           .filter(F.col("round") == 1).collect()}
    assert got["bo"] == 5405.1
    assert got["di"] == 5465.0


def test_unmatched_races(spark):
    res, summary, _ = build(spark)
    assert [tuple(r) for r in unmatched_pit_races(summary, res).collect()] == [("f", 2022, 5, 1)]
    assert [tuple(r)[:3] for r in unmatched_result_races(summary, res).collect()] == [("f", 2022, 9)]
    assert [tuple(r) for r in paired_races(summary, res).collect()] == [("f", 2022, 1, 5, 5)]


def test_merged_details(spark):
    """Names and teams are made up for the test."""
    res, summary, rules = build(spark)
    cells = (
        F.when(F.col("no_raw") == "7", F.create_map(*map(F.lit, ["Driver", "Bö B.[a]", "Constructor", " ", "Grid", " 4 1", "Tyre", "M"])))
        .when(F.col("no_raw") == "1", F.create_map(F.lit("Grid"), F.lit("PL")))
    )
    details = merged_race_details(summary, res.withColumn("extra", cells), rules)
    got = {r["driver_id"]: r for r in details.filter(F.col("round") == 1).collect()}
    assert set(got) == {"ada", "bo", "di", "ed"}
    shown = lambda r: (r["driver"], r["constructor"], r["grid"], r["extra"])
    assert shown(got["bo"]) == ("Bö B.[a]", None, 4, {"Tyre": "M"})
    assert shown(got["ada"]) == shown(got["di"]) == (None, None, None, {})
    assert (got["bo"]["n_pitstops"], got["bo"]["time_s"]) == (3, 5405.123)
