"""Pit-stop summaries from API stops and from the live timing feed.

Medians are Spark's exact ``median`` (the mean of the middle pair).  Its
buffer holds one entry per distinct value of the group and is merged
map-side, so a driver with a very large share of all stops costs memory in
proportion to his distinct durations, not to his stop count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.timing import stop_duration_s
from pitwall.operators.payloads import (
    DEFAULT_SEASONS,
    drivers_from_payloads,
    flatten_pit_stops,
    season_rounds,
)
from pitwall.sources.sizing import broadcast_if_small

RACE = ["series", "season", "round"]
RACE_DRIVER = RACE + ["driver_id"]


def summarize_stops(stops: DataFrame, keys: list[str] = RACE_DRIVER) -> DataFrame:
    """Stop count (bad durations included) and exact median seconds per key."""
    return (
        stops.filter(F.col("driver_id").isNotNull())
        .groupBy(*keys)
        .agg(F.count("*").alias("n_pitstops"), F.median("duration_s").alias("median_pit_s"))
    )


def attach_driver_numbers(summary: DataFrame, drivers: DataFrame) -> DataFrame:
    """Left lookup of the permanent number by driver id; unknown ids get NULL."""
    dim = broadcast_if_small(drivers.select("driver_id", "driver_number"))
    return summary.join(dim, "driver_id", "left")


def pit_summaries(payloads: DataFrame, seasons=DEFAULT_SEASONS, drivers: DataFrame | None = None) -> DataFrame:
    """Per race and driver: stops, median duration and permanent car number.

    Only rounds 1..n of listed seasons with a usable last-round answer count.
    """
    rounds = broadcast_if_small(season_rounds(payloads, seasons))
    stops = flatten_pit_stops(payloads).filter(F.col("season").isin(list(seasons)))
    stops = stops.join(rounds, RACE, "left_semi")
    summary = summarize_stops(stops)
    drivers = drivers if drivers is not None else drivers_from_payloads(payloads)
    return attach_driver_numbers(summary, drivers).select(
        *RACE_DRIVER, "n_pitstops", "median_pit_s", "driver_number"
    )


def driver_pit_profile(payloads: DataFrame) -> DataFrame:
    """Per driver and championship season: stops, races, median and busiest race."""
    return stop_profile(flatten_pit_stops(payloads))


def stop_profile(stops: DataFrame) -> DataFrame:
    """``driver_pit_profile`` over flattened stops (race key, driver_id, duration_s).

    Both parts are grouped aggregations combined map-side: the stop counts
    go through one row per race and driver, and the median's buffer holds
    one entry per distinct duration of the group.
    """
    stops = stops.filter(F.col("driver_id").isNotNull())
    season_keys = ["series", "season", "driver_id"]
    per_race = (
        stops.groupBy(*RACE_DRIVER)
        .agg(F.count("*").alias("n"))
        .groupBy(*season_keys)
        .agg(
            F.sum("n").alias("n_stops"),
            F.count("round").alias("n_races"),
            F.max("n").alias("max_stops_in_race"),
        )
    )
    medians = stops.groupBy(*season_keys).agg(F.median("duration_s").alias("median_s"))
    cond = [per_race[k].eqNullSafe(medians[k]) for k in season_keys]
    return per_race.join(medians, cond).select(
        *[per_race[k] for k in season_keys], "n_stops", "n_races", "median_s", "max_stops_in_race"
    )


def race_pit_activity(payloads: DataFrame) -> DataFrame:
    """Per race: stops, drivers stopping, median, fastest and slowest stop."""
    return (
        flatten_pit_stops(payloads)
        .groupBy(*RACE)
        .agg(
            F.count("*").alias("n_stops"),
            F.count_distinct("driver_id").alias("n_drivers"),
            F.median("duration_s").alias("median_s"),
            F.min("duration_s").alias("fastest_s"),
            F.max("duration_s").alias("slowest_s"),
            F.count_if(F.col("duration_s").isNull()).alias("n_unparsed"),
        )
    )


def fastest_stops_per_race(payloads: DataFrame, k: int = 3) -> DataFrame:
    """The k fastest stops of every race, ranked 1..k.

    The ``row_number() <= k`` filter is planned as a window group limit, which
    also trims each partition before the shuffle.
    """
    stops = flatten_pit_stops(payloads).filter(F.col("duration_s").isNotNull() & F.col("driver_id").isNotNull())
    w = Window.partitionBy(*RACE).orderBy("duration_s", "driver_id", "lap", "page_offset", "pos")
    return (
        stops.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(*RACE, F.col("rank").cast("int").alias("rank"), "driver_id", "lap", "duration_s")
    )


def unknown_driver_stops(payloads: DataFrame, drivers: DataFrame | None = None) -> DataFrame:
    """Driver ids with stops that the driver dimension does not know."""
    drivers = drivers if drivers is not None else drivers_from_payloads(payloads)
    stops = flatten_pit_stops(payloads).filter(F.col("driver_id").isNotNull())
    unknown = stops.join(broadcast_if_small(drivers.select("driver_id")), "driver_id", "left_anti")
    return unknown.groupBy("series", "driver_id").agg(
        F.count("*").alias("n_stops"), F.count_distinct("season", "round").alias("n_races")
    )


# ---------------------------------------------------------------- live feed


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per event_id: its earliest received row, then the smallest duration text.

    Copies of a message are collapsed map-side by the partial aggregate.
    """
    cols = [c for c in events.columns if c not in ("event_id", "received_at", "duration")]
    order = F.struct("received_at", "duration")
    return (
        events.groupBy("event_id")
        .agg(F.min_by(F.struct("received_at", "duration", *cols), order).alias("_w"))
        .select("event_id", "_w.*")
        .select(*events.columns)
    )


def feed_pit_summary(events: DataFrame) -> DataFrame:
    """Per race and driver from the feed: stops, median, first and last lap."""
    once = first_deliveries(events).filter(F.col("driver_id").isNotNull())
    return once.groupBy(*RACE_DRIVER).agg(
        F.count("*").alias("n_pitstops"),
        F.median(stop_duration_s("duration")).alias("median_pit_s"),
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
    )


def feed_vs_api_reconciliation(events: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per-driver stop counts that differ between feed and API, in races both cover."""
    api_stops = flatten_pit_stops(payloads)
    feed_races = events.select(*RACE).distinct()
    api_races = api_stops.select(*RACE).distinct()
    both = feed_races.join(api_races, RACE)
    feed = feed_pit_summary(events).select(*RACE_DRIVER, F.col("n_pitstops").alias("feed_stops"))
    api = (
        api_stops.filter(F.col("driver_id").isNotNull())
        .groupBy(*RACE_DRIVER)
        .agg(F.count("*").alias("api_stops"))
    )
    joined = feed.join(api, RACE_DRIVER, "full_outer").join(both, RACE, "left_semi")
    return joined.select(
        *RACE_DRIVER,
        F.coalesce("feed_stops", F.lit(0)).cast("bigint").alias("feed_stops"),
        F.coalesce("api_stops", F.lit(0)).cast("bigint").alias("api_stops"),
    ).filter(F.col("feed_stops") != F.col("api_stops"))
