"""Who a driver id is: result pages name people, the API gives them ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.names import name_key
from pitwall.functions.text import leading_int
from pitwall.operators.reconcile import apply_number_rules
from pitwall.operators.teams import page_text


def listed_names(listings: DataFrame) -> DataFrame:
    """Every driver id with the names that it is listed under: driver_id, name."""
    name = F.concat(F.coalesce("given_name", F.lit("")), F.lit(" "), F.coalesce("family_name", F.lit("")))
    named = listings.where("driver_id is not null").select("driver_id", name.alias("name")).distinct()
    return named.select("driver_id", name_key("name").alias("name")).distinct()


def driver_identities(merged: DataFrame, listings: DataFrame) -> DataFrame:
    """Per driver id and name on the result page: races, seasons, and whether the API lists the id by that name."""
    named = merged.withColumn("page_name", page_text("Driver")).where("page_name is not null")
    seen = named.groupBy("driver_id", "page_name").agg(
        F.count_distinct("series", "season", "round").alias("n_races"), F.min("season").alias("first_season"), F.max("season").alias("last_season")
    )
    listed = listed_names(listings).withColumn("found", F.lit(True))
    return seen.withColumn("name", name_key("page_name")).join(listed, ["driver_id", "name"], "left").select(
        "driver_id", "page_name", "n_races", "first_season", "last_season", F.coalesce("found", F.lit(False)).alias("listed")
    )


def ids_by_name(listings: DataFrame) -> DataFrame:
    """Names that are listed for a single driver id: name, driver_id."""
    ids = listed_names(listings).where("name <> ''").groupBy("name")
    return ids.agg(F.min("driver_id").alias("driver_id"), F.count(F.lit(1)).alias("n")).where("n = 1").select("name", "driver_id")


def with_driver_id(rows: DataFrame, name: Column | str, listings: DataFrame) -> DataFrame:
    """Add ``driver_id``, found by name; NULL for names that are blank, unknown or not unique."""
    rows = rows.withColumn("_name", name if isinstance(name, Column) else F.col(name))
    spellings = rows.where("_name is not null").select("_name").distinct().select("_name", name_key("_name").alias("name"))
    known = spellings.join(ids_by_name(listings), "name").select("_name", "driver_id")
    return rows.join(known, "_name", "left").drop("_name")


def propose_number_rules(results: DataFrame, listings: DataFrame, drivers: DataFrame, rules: DataFrame) -> DataFrame:
    """The car-number changes that the result pages show, one row per driver and season of a change.

    A driver's number in a season is the one on most of the driver's result rows,
    the smallest of equally common ones.  ``current_number`` is what today's
    rules say.  Used as the only rules, the result gives every driver the shown
    number in every season.
    """
    rows = results.select("season", leading_int("no_raw").alias("number"), page_text("Driver").alias("driver"))
    rows = rows.where("season is not null and number is not null and driver is not null")
    counts = rows.groupBy("season", "number", "driver").agg(F.count(F.lit(1)).alias("n"))
    counts = with_driver_id(counts, "driver", listings).where("driver_id is not null").groupBy("driver_id", "season", "number").agg(F.sum("n").alias("n"))
    shown = counts.groupBy("driver_id", "season").agg(F.max(F.struct("n", -F.col("number"))).alias("most"))
    shown = shown.select("driver_id", "season", (-F.col("most.col2")).alias("shown"), F.col("most.n").alias("n_rows"))
    shown = shown.join(drivers.select("driver_id", "driver_number"), "driver_id", "left")
    before = F.lag("shown").over(Window.partitionBy("driver_id").orderBy("season"))
    due = shown.withColumn("before", F.coalesce(before, "driver_number")).where("before is null or before <> shown")
    return apply_number_rules(due, rules).select(
        "driver_id", F.col("season").alias("from_season"), F.col("shown").alias("driver_number"), "n_rows", F.col("effective_number").alias("current_number")
    )
