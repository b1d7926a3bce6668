"""Teams, stints, names and differences, each on a few rows with the expected ones written out.

All names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from pitwall.operators import compare, identity, pitlane, stints
from pitwall.plans import racing

RESULT = "series string, season int, round int, row_idx int, points double, team string"
EVENT = (
    "event_id long, series string, season int, round int, driver_id string, stop int, lap int, duration string, "
    "emitted_at timestamp, received_at timestamp"
)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def with_page_columns(df, **headers):
    pairs = [x for header, column in headers.items() for x in (F.lit(header), F.col(column))]
    return df.withColumn("extra", F.create_map(*pairs)).drop(*headers.values())


def test_stints(spark):
    key = "series string, season int, round int, driver_id string"
    merged = spark.createDataFrame([("f", 1, 1, "a", 50), ("f", 1, 1, "a", 49), ("f", 1, 1, "b", 3), ("f", 1, 1, "c", None), ("f", 1, 1, "d", 0), ("f", 1, 1, "e", 1)], f"{key}, laps int")
    laps = [("a", x) for x in (30, 10, 10, 50, 51, 0, None)] + [("b", 1), ("b", 2), ("c", 5), ("e", 1)]
    stops = spark.createDataFrame([("f", 1, 1, *x) for x in laps] + [("f", 1, 2, "a", 20)], f"{key}, lap int")
    assert [r[3:] for r in rows(stints.race_stints(merged, stops))] == [
        ("a", 1, 1, 10, 10), ("a", 2, 11, 30, 20), ("a", 3, 31, 50, 20), ("b", 1, 1, 1, 1), ("b", 2, 2, 2, 1), ("b", 3, 3, 3, 1), ("e", 1, 1, 1, 1),
    ]


LISTED = [("ann", "Ánn ", "Le  Roy"), ("ann", None, "Roy"), ("bo", "Bo", None), ("x1", "Sam", "Poe"), ("x2", "SAM", "Poe"), ("kj", "Kjær", "Ås")]


def test_names_of_ids(spark):
    listings = spark.createDataFrame(LISTED, "driver_id string, given_name string, family_name string")
    split = unicodedata.normalize("NFD", "ánn LE ROY")
    merged = [("f", 2020, 1, "ann", split), ("f", 2022, 1, "ann", f" {split}"), ("f", 2022, 1, "ann", split), ("f", 2021, 1, "bo", "Bo"),
              ("f", 2021, 1, "kj", "Kjaer Ås"), ("f", 2021, 1, "new", "Bo"), ("f", 2021, 1, "new", " ")]
    merged = spark.createDataFrame(merged, "series string, season int, round int, driver_id string, name string")
    found = identity.driver_identities(with_page_columns(merged, Driver="name"), listings)
    assert rows(found) == [
        ("ann", split.replace(" ", " "), 2, 2020, 2022, True), ("bo", "Bo", 1, 2021, 2021, True),
        ("kj", "Kjaer Ås", 1, 2021, 2021, False), ("new", "Bo", 1, 2021, 2021, False),
    ]


def test_proposed_rules(spark):
    listings = spark.createDataFrame(LISTED, "driver_id string, given_name string, family_name string")
    shown = [(2019, "4", "Bo"), (2019, "4 1", "bo"), (2019, "9", "Bo"), (2020, "5", "Bo"), (2020, "3", "BO"), (2022, "3", "Bo"), (2021, "", "Bo"),
             (2018, "7", "Ánn Le Roy"), (2019, "7", "Roy"), (2019, "1", "Sam Poe"), (2019, "1", "")]
    results = with_page_columns(spark.createDataFrame(shown, "season int, no_raw string, name string"), Driver="name")
    drivers = spark.createDataFrame([("bo", 4), ("ann", None)], "driver_id string, driver_number int")
    rules = spark.createDataFrame([("bo", 2020, 8, dt.datetime(2020, 1, 1))], "driver_id string, from_season int, driver_number int, recorded_at timestamp")
    assert rows(identity.propose_number_rules(results, listings, drivers, rules)) == [("ann", 2018, 7, 1, None), ("bo", 2020, 3, 1, 8)]


def test_differences(spark):
    schema = "series string, season int, round int, driver_id string, row_idx int, driver_number int, n_pitstops long, median_pit_s double, laps int, time_s double, points double, position string, time_kind string, status string"
    same = (4, 2, 22.5, 50, 5400.0, 25.0, "1", "clock", None)
    old = [("f", 1, 1, "a", 1, *same), ("f", 1, 1, "b", 2, *same), ("f", 1, 1, "b", 5, *same), ("f", 1, 2, "a", 1, *same), ("f", 1, 1, "c", 3, *same)]
    new = [("f", 1, 1, "a", 9, 4, 3, 22.50005, None, 5400.0, 25.0, "2", "clock", ""), ("f", 1, 1, "b", 2, *same), ("f", 1, 3, "a", 1, *same), ("f", 1, 1, "d", 3, *same)]
    found = compare.merged_differences(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema))
    assert [r[2:] for r in rows(found)] == [
        (1, "a", 1, "laps", 50.0, None, None, None), (1, "a", 1, "n_pitstops", 2.0, 3.0, None, None), (1, "a", 1, "position", None, None, "1", "2"),
        (1, "a", 1, "status", None, None, None, ""), (1, "b", 2, "row", None, None, "present", None), (1, "c", 1, "row", None, None, "present", None),
        (1, "d", 1, "row", None, None, None, "present"),
    ]


def at(second):
    return dt.datetime(2020, 5, 1, 12) + dt.timedelta(seconds=second)


def test_combined_log(spark):
    api = [("f", 1, 1, "a", 1, 30, 0, 9, 1.0), ("f", 1, 1, "a", 1, 0, 5, 10, 22.5), ("f", 1, 1, "a", 2, 0, 6, None, None), ("f", 1, 1, "a", None, 0, 7, 1, 1.0), ("f", 1, 1, "b", 1, 0, 8, 4, 20.0)]
    api = spark.createDataFrame(api, "series string, season int, round int, driver_id string, stop int, page_offset int, pos int, lap int, duration_s double")
    feed = [
        (1, "f", 1, 1, "a", 1, 10, "22.501", at(5), at(9)), (1, "f", 1, 1, "a", 1, 99, "99.000", at(5), at(20)), (2, "f", 1, 1, "a", 2, 30, "25.000", at(60), at(61)),
        (3, "f", 1, 1, "c", 1, 7, None, at(3), at(4)), (4, "f", 1, 1, None, 1, 7, None, at(3), at(4)), (5, "f", 1, 1, "a", 1, 1, "1", at(6), at(6)),
    ]
    assert [r[3:] for r in rows(pitlane.combined_stop_log(api, spark.createDataFrame(feed, EVENT)))] == [
        ("a", 1, "both", 10, 22.5, True), ("a", 2, "both", 30, 25.0, False), ("b", 1, "api", 4, 20.0, False), ("c", 1, "feed", 7, None, False),
    ]


def test_traffic_equals_pairwise_count(spark):
    # In seconds: start and duration of each made-up stop; 100 and 700 lie in later minutes.
    stops = [(0, "20"), (10, "30.000"), (20, "5"), (20, "n/a"), (20, "0"), (25, None), (40, "21"), (10, "1:35.000"), (100, "700"), (700, "3"), (700, "3"), (800, "9")]
    events = [(i, "f", 1, 1 + (i == 11), "a" if i else None, 1, i, d, at(s), at(s + 1)) for i, (s, d) in enumerate(stops)]
    length = [20, 30, 5, 0, 0, 0, 21, 95, 700, 3, 3, 9]
    inside = lambda i, j: i != j and (i == 11) == (j == 11) and stops[j][0] <= stops[i][0] < stops[j][0] + length[j]
    want = {i: sum(inside(i, j) for j in range(len(stops))) for i in range(len(stops))}
    got = pitlane.pit_lane_traffic(spark.createDataFrame(events + events[:3], EVENT)).collect()
    assert {r.event_id: r.n_in_lane for r in got} == want and len(got) == len(stops)


def test_folder_of_files(spark, scratch):
    api = "DriverId,NPitstops,MedianPitStopDuration,DriverNumber\nann,3,20.5,4\n"
    wiki = "﻿Pos.,No.,Driver,Constructor,Laps,Time/Retired,Grid,Points\n2,4,Änn,Team,50,1:30:00.000,1,18\n"
    files = {"data/x/2020/API_3_2020.csv": api, "data/x/2020/WIKI_3_A%C3%B8[b].csv": wiki, "data/x/2020/API_4_2020.csv": api, "data/x/2020/WIKI_5_A.csv": wiki, "data/x/2020/notes.txt": "x"}
    for path, content in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{path}"), exist_ok=True)
        with open(f"{scratch}/in/{path}", "w", encoding="utf-8") as f:
            f.write(content)
    rules = spark.createDataFrame([], "driver_id string, from_season int, driver_number int, recorded_at timestamp")
    merged = racing.archive_folder_merge(spark, f"{scratch}/in", rules, f"{scratch}/out")
    assert rows(merged) == [("x", 2020, 3, "ann", 4, 3, 20.5, 1, "2", 50, 5400.0, "clock", None, 18.0)]
    assert [r.path for r in spark.read.parquet(f"{scratch}/out/api_only_files").collect()] == ["data/x/2020/API_4_2020.csv"]
    assert [r.path for r in spark.read.parquet(f"{scratch}/out/wiki_only_files").collect()] == ["data/x/2020/WIKI_5_A.csv"]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        racing.archive_folder_merge(spark, f"{scratch}/missing", rules)
