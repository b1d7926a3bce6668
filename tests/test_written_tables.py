"""Files and tables that jobs write hold exactly the expected rows when read back."""

from __future__ import annotations

import csv
import glob

from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators.reconcile import merge_races, union_races
from pitwall.plans import pages
from pitwall.sources import sinks
from tests.test_html_extraction import HOST, pages_df
from tests.test_worked_race import build

# Made-up archive files for the test; the second has its own column order and bad cells.
PIT_FILES = {
    "API_3_2020.csv": "DriverId,NPitstops,MedianPitStopDuration,DriverNumber\nada,2,22.5,44.0\n\"bo, jr\",1,,\n",
    "API_4_2020.csv": "DriverNumber,DriverId,NPitstops,MedianPitStopDuration\n7,ada,x,fast\n",
    "WIKI_3_2020_A.csv": "Pos.,No.\n1,44\n",
}
PIT_ROWS = {(1, "x", 2020, 3, "ada", 2, 22.5, 44), (2, "x", 2020, 3, "bo, jr", 1, None, None), (1, "x", 2020, 4, "ada", None, None, 7)}


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_result_tables_replace_only_given_seasons(spark, scratch):
    row = lambda season, n, pos: ("f", season, 1, "u", n, pos, "7", "50", "1:00:00.000", "25", {"Driver": "Bo"})
    table = lambda *r: spark.createDataFrame(list(r), schemas.RESULT_ROWS)
    sinks.write_result_tables(table(row(2019, 1, "1"), row(2019, 2, "2"), row(2020, 1, "1")), f"{scratch}/results")
    sinks.write_result_tables(table(row(2019, 1, "DSQ")), f"{scratch}/results")
    stored = pages.read_results(spark, f"{scratch}/results")
    assert rows(stored) == rows(table(row(2019, 1, "DSQ"), row(2020, 1, "1")))


def test_page_records(spark, scratch):
    pages_df(spark).write.parquet(f"{scratch}/wiki_pages.parquet")
    (record,) = pages.write_page_records(spark, scratch).collect()
    assert tuple(record)[:4] == (2020, "2020_A_Grand_Prix_(X)", f"{HOST}/wiki/2020_A_Grand_Prix_(X)", 3)
    assert record.table[1] == {
        "Pos.": "2", "No.": "7", "Driver": "Bo", "Laps 1": "50", "Time/Retired": "+5.123", "Start": "1", "Pts.": "18",
    }


def test_merged_export(spark, scratch):
    res, summary, rules = build(spark)
    merged = merge_races(summary, res, rules)
    sinks.write_merged(merged, f"{scratch}/merged")
    assert rows(sinks.read_csv(spark, f"{scratch}/merged", schemas.MERGED)) == rows(merged.select(*schemas.names(schemas.MERGED)))
    lines = []
    for name in sorted(glob.glob(f"{scratch}/merged/*.csv")):
        with open(name, encoding="utf-8", newline="") as f:
            lines += list(csv.reader(f))[1:]
    assert [line[3] for line in lines] == ["ada", "bo", "di", "ed"]
    assert lines[1] == ["f", "2022", "1", "bo", "7", "3", "42.0", "2", "2", "50", "5405.123", "gap", "", "18.0"]


def test_union_of_live_and_archive(spark):
    live = spark.createDataFrame([("f", 2022, "ada", 1.5)], "series string, season int, driver_id string, points double")
    archive = spark.createDataFrame([("bo", "f", 2019)], "driver_id string, series string, season int")
    both = union_races(live, archive).select("source", "series", "season", "driver_id", "points")
    assert rows(both) == [("archive", "f", 2019, "bo", None), ("live", "f", 2022, "ada", 1.5)]
    assert both.where(F.col("source").isNull()).count() == 0
