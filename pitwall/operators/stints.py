"""Stints: the laps that a car drives between two pit stops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.pitstops import RACE_DRIVER


def race_stints(merged: DataFrame, stops: DataFrame) -> DataFrame:
    """Each driver's stints in lap order; together they cover every completed lap once.

    A stint ends on the lap of a stop, the last one on the driver's last completed
    lap.  Stops outside the completed laps and repeated ones change nothing.
    """
    driven = merged.groupBy(*RACE_DRIVER).agg(F.max("laps").alias("laps")).where("laps > 0")
    stopped = stops.where("lap >= 1").groupBy(*RACE_DRIVER).agg(F.collect_set("lap").alias("stops"))
    inside = F.filter(F.coalesce("stops", F.array().cast("array<int>")), lambda lap: lap < F.col("laps"))
    ends = F.sort_array(F.array_append(inside, F.col("laps")))
    rows = driven.join(stopped, RACE_DRIVER, "left").withColumn("ends", ends)
    rows = rows.select(*RACE_DRIVER, "ends", F.posexplode("ends").alias("before", "last_lap"))
    first = F.when(F.col("before") == 0, 1).otherwise(F.get("ends", F.col("before") - 1) + 1)
    return rows.select(
        *RACE_DRIVER, (F.col("before") + 1).alias("stint"), first.alias("first_lap"), "last_lap", (F.col("last_lap") - first + 1).alias("n_laps")
    )
