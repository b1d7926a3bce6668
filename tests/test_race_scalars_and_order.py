"""Per-race scalars, export numbering and pit profiles against plain-Python versions.

The rows are built here and include odd cases: a race holding most of the
rows, a race with a NULL season, repeated rows, a race with no winner, and
several Spark partitions.
"""

from __future__ import annotations

import random
import statistics

from pitwall.operators.cleaning import clean_results
from pitwall.operators.pitstops import stop_profile
from pitwall.operators.reconcile import order_merged

RESULT_COLS = (
    "series string, season int, round int, row_idx int, pos_raw string, no_raw string, "
    "laps_raw string, time_raw string, points_raw string"
)


def result_rows():
    rng = random.Random(7)
    rows = []
    # A hot race with many rows: winner, gaps, lapped cars and retirements.
    rows.append(("f", 2021, 1, 1, "1", "3", "60", "1:31:02.500", "25"))
    for i in range(2, 400):
        kind = rng.choice(["gap", "gap", "lap", "ret"])
        t = {"gap": f"+{rng.randint(0, 90)}.{rng.randint(0, 999):03d}", "lap": "+1 lap", "ret": "Gearbox"}[kind]
        rows.append(("f", 2021, 1, i, str(i), str(i), "59", t, ""))
    # NULL season, with a winner; a race with no position-1 row; a repeated row.
    rows.append(("f", None, 2, 1, "1", "5", "10", "0:40:00.000", "25"))
    rows.append(("f", None, 2, 2, "2", "6", "10", "+2.000", "18"))
    rows.append(("g", 2022, 3, 1, "2", "8", "10", "+2.000", "18"))
    rows.append(("g", 2022, 3, 2, "Ret", "9", "3", "Engine", ""))
    rows.append(("g", 2022, 4, 1, "1", "8", "10", "1:00:00.000", "25"))
    rows.append(("g", 2022, 4, 1, "1", "8", "10", "1:00:00.000", "25"))
    rows.append(("g", 2022, 4, 2, "2", "9", "9", "+1 lap", "18"))
    return rows


def clock_ms(t):
    h, m, s = t.split(":")
    return (int(h) * 3600 + int(m) * 60) * 1000 + round(float(s) * 1000)


def brute_times(rows):
    """Race time in seconds per (race, row_idx), straight from the rules."""
    races = {}
    for r in rows:
        races.setdefault(r[:3], []).append(r)
    out = []
    for key, rs in races.items():
        winners = sorted((r for r in rs if r[4] == "1"), key=lambda r: r[3])
        leader = clock_ms(winners[0][7]) if winners else None
        own = {}
        for r in rs:
            t = r[7]
            if ":" in t and not t.startswith("+"):
                own[id(r)] = clock_ms(t)
            elif t.startswith("+") and "lap" not in t:
                own[id(r)] = None if leader is None else leader + round(float(t[1:]) * 1000)
            else:
                own[id(r)] = None
        known = [v for v in own.values() if v is not None]
        largest = max(known) if known else None
        for r in rs:
            v = largest if "lap" in r[7] else own[id(r)]
            out.append((*key, r[3], None if v is None else v / 1000.0))
    return sorted(out, key=repr)


def test_clean_results_times_match_brute_force(spark):
    rows = result_rows()
    df = spark.createDataFrame(rows, RESULT_COLS).repartition(5)
    got = sorted(
        [(r["series"], r["season"], r["round"], r["row_idx"], r["time_s"]) for r in clean_results(df).collect()],
        key=repr,
    )
    want = brute_times(rows)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4]
        assert (g[4] is None and w[4] is None) or abs(g[4] - w[4]) < 1e-9, (g, w)


def test_order_merged_numbers_rows_in_export_order(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(3000):
        race = rng.choice([("f", 2021, 1)] * 6 + [("f", 2021, 2), ("g", 2020, 10), ("g", None, 1)])
        rows.append((*race, rng.choice(["ada", "bo", None, "cy"]), rng.randint(1, 30)))
    df = spark.createDataFrame(rows, "series string, season int, round int, driver_id string, row_idx int").repartition(7)
    got = order_merged(df).collect()
    assert [r["seq"] for r in got] == list(range(1, len(rows) + 1))

    def key(r):
        return tuple((v is not None, v if v is not None else 0) for v in r)

    assert [tuple(r)[1:] for r in got] == sorted(rows, key=key)


def test_driver_pit_profile_matches_brute_force(spark):
    rng = random.Random(11)
    stops = []
    for _ in range(2000):
        season = rng.choice([2019, 2019, 2019, 2020])
        rnd = rng.randint(1, 4)
        driver = rng.choice(["ada", "ada", "ada", "bo", "cy"])
        stops.append(("f", season, rnd, driver, rng.choice([None, round(rng.uniform(19, 40), 3)])))
    df = spark.createDataFrame(stops, "series string, season int, round int, driver_id string, duration_s double")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in stop_profile(df).collect()}
    want = {}
    for key in {s[:2] + (s[3],) for s in stops}:
        mine = [s for s in stops if s[:2] + (s[3],) == key]
        per_race = {}
        for s in mine:
            per_race[s[2]] = per_race.get(s[2], 0) + 1
        durs = [s[4] for s in mine if s[4] is not None]
        want[key] = (len(mine), len(per_race), statistics.median(durs) if durs else None, max(per_race.values()))
    assert set(got) == set(want)
    for k in want:
        g, w = got[k], want[k]
        assert g[0] == w[0] and g[1] == w[1] and g[3] == w[3], (k, g, w)
        assert abs(g[2] - w[2]) < 1e-9, (k, g, w)

