"""Reports over the small worked race, with every expected row written out."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitwall.operators import cleaning
from pitwall.operators import reconcile as rc
from tests.test_worked_race import build

RACE = ["series", "season", "round"]


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_merge_reports(spark):
    res, summary, rules = build(spark)
    assert rows(rc.join_orphans(summary, res, rules)) == {("pit", "f", 2022, 1, "zed", None), ("result", "f", 2022, 1, "3", 9)}
    assert rows(rc.duplicate_car_numbers(summary, res, rules)) == set()
    twice = res.unionByName(res.where("row_idx = 2").withColumn("row_idx", F.lit(6)))
    assert rows(rc.duplicate_car_numbers(summary, twice, rules)) == {("result", "f", 2022, 1, 7, 2)}


def test_standings_and_stops_against_finish(spark):
    res, summary, rules = build(spark)
    merged = rc.merge_races(summary, res, rules)
    assert rows(rc.driver_season_standings(merged)) == {
        ("f", 2022, "ada", 1, 26.0, 1, 1, 1),
        ("f", 2022, "bo", 1, 18.0, 0, 2, 2),
        ("f", 2022, "di", 1, 12.0, 0, 4, 3),
        ("f", 2022, "ed", 1, 0.0, 0, None, 4),
    }
    assert rows(rc.pit_stops_vs_finish(merged)) == {(2, 1, 1.0, 26.0, 1.0), (1, 1, 4.0, 12.0, 0.0), (3, 1, 2.0, 18.0, 1.0)}


def test_race_summaries(spark):
    res, _, _ = build(spark)
    second_winner = res.where("row_idx = 1 and round = 1").withColumn("row_idx", F.lit(7)).withColumn("time_raw", F.lit("0:59:00.000"))
    assert rows(cleaning.race_leader_times(res.unionByName(second_winner), RACE)) == {("f", 2022, 1, 1, 5400.0), ("f", 2022, 9, 1, 3600.0)}
    cleaned = cleaning.clean_results(res, RACE)
    assert rows(cleaning.race_result_summary(cleaned, RACE)) == {
        ("f", 2022, 1, 5, 4, 1, 1, 5400.0, 5465.678, 71.0),
        ("f", 2022, 9, 1, 1, 0, 0, 3600.0, 3600.0, 25.0),
    }
    spelt = res.where("row_idx = 5").withColumn("time_raw", F.lit(" ENGINE ")).withColumn("row_idx", F.lit(8))
    reasons = cleaning.retirement_reasons_by_season(cleaning.clean_results(res.unionByName(spelt), RACE))
    assert rows(reasons.select("season", "reason", "n_rows", "n_races")) == {(2022, "engine", 2, 1)}
