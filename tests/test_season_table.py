"""Stored seasons are replaced one by one; backfilled seasons equal one run over all of them."""

from __future__ import annotations

from pyspark.sql import types as T

from pitwall.operators.pitstops import pit_summaries
from pitwall.operators.reconcile import merge_races
from pitwall.plans import racing
from pitwall.plans.pages import results_table
from pitwall.schemas import MERGED, names
from pitwall.sources import tables
from pitwall.sources.season_table import SeasonTable

SCHEMA = T.StructType().add("series", "string").add("season", "integer").add("points", "double")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_only_given_seasons_change(spark, scratch):
    table = SeasonTable(spark, f"{scratch}/points", SCHEMA)
    assert table.seasons() == [] and table.read().count() == 0
    data = lambda *r: spark.createDataFrame(list(r), SCHEMA)
    table.replace(data(("a", 2019, 1.0), ("b", 2019, 2.0), ("a", 2020, 3.0), ("a", None, 4.0)))
    table.replace(data(("c", 2019, 5.0), ("c", 2021, 6.0), ("c", 2022, 7.0)), [2019, 2021, 2030])
    want = [("a", 2020, 3.0), ("a", None, 4.0), ("c", 2019, 5.0), ("c", 2021, 6.0)]
    assert rows(table.read()) == want and table.seasons() == [2019, 2020, 2021, None]
    table.replace(data(), [2020, 2021])
    assert rows(table.read()) == [("a", None, 4.0), ("c", 2019, 5.0)]
    # Rows of an update that stopped before its list was written are not part of the table.
    data(("x", 2019, 9.0)).write.partitionBy("season").parquet(f"{scratch}/points/rows/batch=stopped")
    assert rows(SeasonTable(spark, f"{scratch}/points", SCHEMA).read()) == [("a", None, 4.0), ("c", 2019, 5.0)]
    table.replace(data())
    assert table.seasons() == [] and table.read().columns == ["series", "season", "points"]


def test_backfill_equals_one_run(spark, sf0001, scratch):
    got = racing.season_backfill(spark, sf0001, ["2018", 2017, 2016, 2017], scratch)
    summary = pit_summaries(tables.api_payloads(spark, sf0001), range(2016, 2024))
    want = rows(merge_races(summary, results_table(spark, sf0001), tables.number_rules(spark, sf0001)).select(*names(MERGED)))
    assert rows(got) == want and {r[1] for r in want} & {2016, 2017, 2018}
    table = SeasonTable(spark, f"{scratch}/merged", MERGED)
    assert racing.backfill_seasons(spark, sf0001, table, [2016, "1990"]) == [1990]
    assert rows(table.read()) == want
    assert rows(spark.read.parquet(f"{scratch}/merged-seasons-without-data")) == [(1990,)]
