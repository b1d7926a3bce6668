"""All result tables of a race weekend: qualifying, sprint and race, one row per car."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.text import is_blank, leading_int
from pitwall.functions.timing import points_value, position_value
from pitwall.operators import html
from pitwall.operators.cleaning import RACE
from pitwall.operators.identity import with_driver_id


def _rows_below_header(t: Column) -> Column:
    width = F.size(html.header_of(t))
    return F.filter(t["rows"], lambda r, i: (i > 0) & (F.size(r) == width) & (width > 0))


def is_qualifying(t: Column) -> Column:
    return F.array_contains(t["classes"], "wikitable") & F.array_contains(t["th_texts"], "Q1") & (F.size(_rows_below_header(t)) > 0)


def weekend_tables(pages: DataFrame) -> DataFrame:
    """The calendar, result and qualifying tables of every url's latest successful fetch."""
    wanted = lambda t: html.is_calendar(t) | html.is_result_candidate(t) | is_qualifying(t)
    parsed = html.parsed_fetches(pages, with_links=False)
    return html.latest_per_url(parsed.select("url", "page_id", "fetched_at", F.filter("tables", wanted).alias("tables")), ["tables"])


def session_rows(parsed: DataFrame) -> DataFrame:
    """Rows of the race, sprint and qualifying tables of each page, named by their own headers."""
    results = F.filter("tables", lambda t: html.is_result_candidate(t) & (F.size(html.kept_rows(t)) > 0))
    picked = parsed.select("url", results.alias("results"), F.filter("tables", is_qualifying).alias("qualifying"))
    race, sprint = (F.try_element_at("results", F.lit(i)) for i in (-1, -2))
    qualifying = F.try_element_at("qualifying", F.lit(-1))
    session = lambda name, t, rows: F.struct(F.lit(name).alias("session"), html.header_of(t).alias("header"), rows.alias("body"))
    sessions = F.array(
        session("race", race, html.kept_rows(race)), session("sprint", sprint, html.kept_rows(sprint)),
        session("qualifying", qualifying, _rows_below_header(qualifying)),
    )
    tables = picked.select("url", F.explode(sessions).alias("s")).select("url", "s.session", "s.header", F.posexplode("s.body").alias("row_idx", "row"))
    cells = F.transform("row", lambda c: c["text"])
    return tables.select("url", "session", "row_idx", *html.name_cells(html.aliased_header(F.col("header")), cells))


def race_weekends(parsed: DataFrame, listings: DataFrame, summary: DataFrame) -> DataFrame:
    """One row per race and car number found in any of the weekend's tables.

    The first row of a repeated number counts.  Cars without a row in a table have
    NULL there.  Drivers get their id by name; one with an id but no pit stops
    has 0 stops, provided that the race has stops at all.  ``parsed`` and
    ``summary`` are read twice and should be stored.
    """
    text = lambda header: F.try_element_at("extra", F.lit(header))
    rows = session_rows(parsed).withColumn("car_number", leading_int("no_raw")).where("car_number is not null")
    row = F.struct(
        position_value("pos_raw").alias("position"), points_value("points_raw").alias("points"),
        F.when(~is_blank(text("Driver")), text("Driver")).alias("driver"),
        leading_int(text("Grid")).alias("grid"), leading_int(text("Final grid")).alias("final_grid"),
    )
    first = lambda name: F.min_by("row", F.when(F.col("session") == name, F.col("row_idx"))).alias(name)
    cars = rows.withColumn("row", row).groupBy("url", "car_number").agg(first("race"), first("sprint"), first("qualifying"))
    calendar = html.season_calendar(parsed).select(*RACE, F.col("report_url").alias("url"))
    cars = calendar.join(cars, "url").select(
        *RACE,
        "car_number",
        F.coalesce("race.driver", "qualifying.driver", "sprint.driver").alias("driver"),
        F.col("qualifying.position").alias("quali_position"),
        F.coalesce("qualifying.final_grid", "race.grid").alias("grid"),
        F.col("sprint.position").alias("sprint_position"),
        F.col("sprint.points").alias("sprint_points"),
        F.col("race.position").alias("race_position"),
        F.col("race.points").alias("race_points"),
    )
    columns = cars.columns
    cars = with_driver_id(cars, "driver", listings)
    stops = summary.select(*RACE, "driver_id", F.col("n_pitstops").alias("n"), "median_pit_s")
    races = summary.select(*RACE).distinct().withColumn("has_stops", F.lit(True))
    none = F.when(F.col("driver_id").isNotNull() & F.col("has_stops"), F.lit(0))
    return cars.join(stops, [*RACE, "driver_id"], "left").join(races, RACE, "left").select(
        *columns[:5], "driver_id", *columns[5:], F.coalesce("n", none).cast("long").alias("n_pitstops"), "median_pit_s"
    )
