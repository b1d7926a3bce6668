"""Single pit stops: one log from two sources, and traffic in the pit lane."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.timing import stop_duration_s
from pitwall.operators.ordered import running_sum
from pitwall.operators.pitstops import RACE, RACE_DRIVER, first_deliveries

TOLERANCE_S = 0.0005
# Running counts are cut into minutes, so that a race with very many messages is the work of many tasks.
MINUTE_US = 60_000_000


def combined_stop_log(api_stops: DataFrame, events: DataFrame) -> DataFrame:
    """One row per stop that the API or the live feed has, with what both know about it.

    The API's lap and duration count, the feed's where the API has none;
    ``conflict`` marks stops on which the two disagree.  Of a source's repeated
    entries of a stop the first counts.  Both sources go through one grouping.
    """
    key = [*RACE_DRIVER, "stop"]
    order = lambda a, b: F.struct(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).alias("order")
    api = api_stops.select(F.lit("api").alias("side"), *key, order("page_offset", "pos"), "lap", "duration_s")
    feed = first_deliveries(events).withColumn("at", F.unix_micros("emitted_at"))
    feed = feed.select(F.lit("feed").alias("side"), *key, order("at", "event_id"), "lap", stop_duration_s("duration").alias("duration_s"))
    rows = api.unionByName(feed).where("driver_id is not null and stop is not null")
    first = lambda side: F.min_by(F.struct("lap", "duration_s"), F.when(F.col("side") == side, F.col("order"))).alias(side)
    stops = rows.groupBy(*key).agg(first("api"), first("feed"))
    unequal = (F.col("api.lap") != F.col("feed.lap"), F.abs(F.col("api.duration_s") - F.col("feed.duration_s")) > TOLERANCE_S)
    return stops.select(
        *key,
        F.when(F.col("feed").isNull(), "api").when(F.col("api").isNull(), "feed").otherwise("both").alias("source"),
        F.coalesce("api.lap", "feed.lap").alias("lap"),
        F.coalesce("api.duration_s", "feed.duration_s").alias("duration_s"),
        (F.coalesce(unequal[0], F.lit(False)) | F.coalesce(unequal[1], F.lit(False))).alias("conflict"),
    )


def pit_lane_traffic(events: DataFrame) -> DataFrame:
    """For every stop the number of other cars in the pit lane when it begins.

    Cars there are those that came in until then less those that had left.  Both
    are running sums over the race's moments, so stops are never paired.
    """
    stops = first_deliveries(events).select(
        "event_id", *RACE, "driver_id", "lap", stop_duration_s("duration").alias("duration_s"), F.unix_micros("emitted_at").alias("at")
    )
    stops = stops.withColumn("leaves", F.col("at") + F.round(F.col("duration_s") * 1_000_000).cast("long"))
    stays = stops.where("leaves > at")
    moments = stays.select(*RACE, "at", F.lit(1).alias("cars")).unionByName(stays.select(*RACE, F.col("leaves").alias("at"), F.lit(-1).alias("cars")))
    moments = moments.unionByName(stops.select(*RACE, "at", F.lit(0).alias("cars"))).groupBy(*RACE, "at").agg(F.sum("cars").alias("cars"))
    counted = running_sum(moments, RACE, "at", "cars", "n_cars", block=F.floor(F.col("at") / MINUTE_US))
    itself = F.when(F.col("leaves") > F.col("at"), 1).otherwise(0)
    return stops.join(counted.select(*RACE, "at", "n_cars"), [*RACE, "at"]).select(
        "event_id", *RACE, "driver_id", "lap", "duration_s", (F.col("n_cars") - itself).alias("n_in_lane")
    )
