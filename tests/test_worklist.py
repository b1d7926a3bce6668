"""Requests that are still to be made, from small tables."""

from __future__ import annotations

import datetime as dt
import json

from pitwall.operators.worklist import fetch_worklist

DAY = dt.datetime(2024, 1, 1)


def answer(limit=None, total=None, **content):
    fields = {k: v for k, v in (("limit", limit), ("total", total)) if v is not None}
    return json.dumps({"MRData": {**fields, **content}})


LAST = answer(RaceTable={"round": "2"})
# Made-up answers: a listing whose second page is missing, a round that failed twice, and one that lacks its last page.
PAYLOADS = [
    (1, "drivers", "f", None, None, 0, 200, answer("100", "150")),
    (2, "last_round", "f", 2020, None, 0, 200, LAST),
    (3, "last_round", "f", 2021, None, 0, 500, "error"),
    (3, "last_round", "f", 2021, None, 0, 500, "error"),
    (4, "pitstops", "f", 2020, 1, 0, 429, "slow down"),
    (5, "pitstops", "f", 2020, 1, 0, 200, "{cut"),
    (6, "pitstops", "f", 2020, 2, 0, 200, answer("30", "70")),
    (7, "pitstops", "f", 2020, 2, 30, 200, answer("30", "70")),
    (8, "pitstops", "f", 2020, 2, 60, 503, "busy"),
    (9, "pitstops", "f", 2020, 7, 0, 200, answer("30", "70")),
    (10, "last_round", "f", 2011, None, 0, 500, "error"),
]
PAGES = [(1, "u/ok", 404, None), (2, "u/ok", 200, "<p>"), (3, "u/gone", 404, "no"), (4, "u/gone", None, None), (5, "u/no-html", 200, None)]
CALENDAR = [("f", 2020, 1, "u/ok"), ("f", 2020, 2, "u/new"), ("f", 2020, 3, None), ("g", 2022, 1, "u/new"), (None, 2022, 1, "u/gone")]


def test_worklist(spark):
    payloads = spark.createDataFrame(
        [(*p[:7], DAY, p[7]) for p in PAYLOADS],
        "payload_id long, endpoint string, series string, season int, round int, page_offset int, status int, fetched_at timestamp, body string",
    )
    pages = spark.createDataFrame([(i, u, DAY, s, h) for i, u, s, h in PAGES], "page_id long, url string, fetched_at timestamp, status int, html string")
    calendar = spark.createDataFrame(CALENDAR, "series string, season int, round int, report_url string")
    got = {tuple(r) for r in fetch_worklist(calendar, pages, payloads).collect()}
    page = lambda url, n: ("page", url, None, None, None, None, None, n)
    api = lambda *r: ("api", None, *r)
    assert got == {
        page("u/gone", 2), page("u/no-html", 1), page("u/new", 0),
        api("drivers", "f", None, None, 100, 0), api("drivers", "g", None, None, 0, 0),
        api("last_round", "f", 2021, None, 0, 1), api("last_round", "g", 2022, None, 0, 0),
        api("pitstops", "f", 2020, 1, 0, 2), api("pitstops", "f", 2020, 2, 60, 1),
    }
