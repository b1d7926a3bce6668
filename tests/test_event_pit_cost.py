"""Event pit cost against a plain-Python version on built rows.

Odd rows: a round with no link, stops with no duration, stops of a round the
calendar does not list, and an event held in one season only.
"""

from __future__ import annotations

import random
import statistics

from pitwall.operators.reconcile import event_pit_cost

HOST = "https://wiki.example.org/wiki/"


def slope(points):
    n = len(points)
    if n < 2:
        return None
    mx = sum(x for x, _ in points) / n
    my = sum(y for _, y in points) / n
    sxx = sum((x - mx) ** 2 for x, _ in points)
    if sxx == 0:
        return None
    return sum((x - mx) * (y - my) for x, y in points) / sxx


def test_event_pit_cost_matches_brute_force(spark):
    rng = random.Random(5)
    calendar = []
    for season in (2019, 2020, 2021):
        calendar.append(("f", season, 1, f"{HOST}{season}_Alpha_Grand_Prix"))
        calendar.append(("f", season, 2, f"{HOST}{season}_Beta_Grand_Prix"))
        calendar.append(("f", season, 3, None))
    calendar.append(("f", 2022, 1, f"{HOST}2022_Gamma_Grand_Prix"))
    stops = []
    for _ in range(600):
        season = rng.choice([2019, 2020, 2021, 2022])
        rnd = rng.choice([1, 2, 3, 4])
        stops.append(("f", season, rnd, rng.choice([None, round(rng.uniform(20, 30), 3)])))
    cal = spark.createDataFrame(calendar, "series string, season int, round int, report_url string")
    st = spark.createDataFrame(stops, "series string, season int, round int, duration_s double")
    got = {(r["series"], r["event"]): r for r in event_pit_cost(cal, st).collect()}

    names = {c[:3]: c[3].rsplit("/", 1)[1][5:] for c in calendar if c[3] is not None}
    by_event: dict[tuple, list] = {}
    for s in stops:
        if s[3] is not None and s[:3] in names:
            by_event.setdefault((s[0], names[s[:3]]), []).append((s[1], s[3]))
    assert set(got) == set(by_event)
    for key, rows in by_event.items():
        seasons = sorted({x for x, _ in rows})
        medians = [(x, statistics.median([d for y, d in rows if y == x])) for x in seasons]
        r = got[key]
        assert r["n_stops"] == len(rows) and r["n_seasons"] == len(seasons)
        assert abs(r["median_s"] - statistics.median([d for _, d in rows])) < 1e-9
        want = slope([(float(x), m) for x, m in medians])
        assert (r["trend_s_per_season"] is None) == (want is None)
        if want is not None:
            assert abs(r["trend_s_per_season"] - want) < 1e-9
