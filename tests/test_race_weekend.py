"""Qualifying, sprint and race of one made-up weekend become one row per car."""

from __future__ import annotations

import datetime as dt

from pitwall.operators.weekend import race_weekends, weekend_tables

HOST = "https://wiki.example.org/wiki"


def table(header, *rows, kind="wikitable"):
    cells = lambda tag, r: "".join(f"<{tag}>{c}</{tag}>" for c in r)
    return f'<table class="{kind}"><tr>{cells("th", header)}</tr>{"".join(f"<tr>{cells("td", r)}</tr>" for r in rows)}</table>'


RESULT = ["Pos.", "No.", "Driver", "Constructor", "Laps", "Time/Retired", "Grid", "Points"]
CALENDAR = table(["Round", "Report"], ["1", f'<a href="{HOST}/2020_A">x</a>'], ["Source"], kind="wikitable sortable")
PAGE = (
    table(["Pos.", "No.", "Driver", "Q1", "Final grid"], ["1", "4", "Ann Roy", "1:20", "3"], ["2", "9", "Cy", "1:21", "PL"], ["3", "12", "Di", "1:22", "2"])
    + table(RESULT, ["1", "9", "Cy", "Fox", "10", "20:00.000", "1", "8 1"], ["2", "4", "", "Owl", "10", "+1.0", "2", "7"], ["Source"])
    + table(RESULT)
    + table(RESULT, ["1", "4", "Ann Roy", "Owl", "50", "1:30:00.000", "5", "25"], ["Ret", "9", " ", "Fox", "9", "Engine", "6", ""],
            ["8", "4", "Other", "Owl", "50", "+1 lap", "7", "1"], ["9", "", "No number", "Owl", "50", "+1 lap", "7", "1"], ["Source"])
)


def test_one_row_per_car(spark):
    day = dt.datetime(2024, 1, 1)
    pages = [(1, f"{HOST}/2020_F", day, 200, CALENDAR), (2, f"{HOST}/2020_A", day, 200, PAGE)]
    pages = spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp, status int, html string")
    listings = spark.createDataFrame([("ann", "ann", "ROY"), ("di", "Di", None)], "driver_id string, given_name string, family_name string")
    summary = spark.createDataFrame([("f", 2020, 1, "ann", 2, 22.5)], "series string, season int, round int, driver_id string, n_pitstops long, median_pit_s double")
    got = sorted(tuple(r)[2:] for r in race_weekends(weekend_tables(pages), listings, summary).collect())
    assert got == [
        (1, 4, "Ann Roy", "ann", "1", 3, "2", 7.0, "1", 25.0, 2, 22.5),
        (1, 9, "Cy", None, "2", 6, "1", 8.0, "Ret", 0.0, None, None),
        (1, 12, "Di", "di", "3", 2, None, None, None, None, 0, None),
    ]
    none = race_weekends(weekend_tables(pages), listings, summary.limit(0)).collect()
    assert {r.n_pitstops for r in none} == {None}
