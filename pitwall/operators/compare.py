"""Comparing two merged datasets field by field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RACE = ["series", "season", "round"]
NUMBERS = ["driver_number", "n_pitstops", "median_pit_s", "laps", "time_s", "points"]
TEXTS = ["position", "time_kind", "status"]
TOLERANCE = 0.0001


def _difference(field: str, numeric: bool) -> Column:
    old, new = F.col(f"archive.{field}"), F.col(f"live.{field}")
    both = old.isNotNull() & new.isNotNull()
    unequal = F.abs(old - new) > TOLERANCE if numeric else old != new
    differs = F.when(both, unequal).otherwise(old.isNotNull() | new.isNotNull())
    none = lambda t: F.lit(None).cast(t)
    values = [old.cast("double"), new.cast("double"), none("string"), none("string")] if numeric else [none("double"), none("double"), old, new]
    names = ["archive_num", "live_num", "archive_text", "live_text"]
    return F.when(differs, F.struct(F.lit(field).alias("field"), *[v.alias(n) for v, n in zip(values, names)]))


def merged_differences(archive: DataFrame, live: DataFrame) -> DataFrame:
    """One row per field that differs between two merged datasets, in races that both have.

    Rows pair by race and driver, repeated ones in ``row_idx`` order.  A row without
    partner gives a single row with the field ``row``.  Both sides go through one
    grouping by race, driver and occurrence; no join multiplies repeated rows.
    """
    turn = F.row_number().over(Window.partitionBy("side", *RACE, "driver_id").orderBy("row_idx"))
    values = F.struct(*NUMBERS, *TEXTS).alias("row")
    tagged = lambda df, side: df.select(F.lit(side).alias("side"), *RACE, "driver_id", "row_idx", values)
    rows = tagged(archive, "archive").unionByName(tagged(live, "live")).withColumn("occurrence", turn)
    one = lambda side: F.any_value(F.when(F.col("side") == side, F.col("row")), ignoreNulls=True).alias(side)
    pairs = rows.groupBy(*RACE, "driver_id", "occurrence").agg(one("archive"), one("live"))
    sides = rows.groupBy(*RACE).agg(F.count_distinct("side").alias("n")).where("n = 2")
    pairs = pairs.join(sides, RACE, "left_semi")

    present = lambda side: F.when(F.col(side).isNotNull(), "present")
    alone = F.struct(
        F.lit("row").alias("field"), F.lit(None).cast("double").alias("archive_num"), F.lit(None).cast("double").alias("live_num"),
        present("archive").alias("archive_text"), present("live").alias("live_text"),
    )
    fields = F.array(*[_difference(f, True) for f in NUMBERS], *[_difference(f, False) for f in TEXTS])
    found = F.when(F.col("archive").isNull() | F.col("live").isNull(), F.array(alone)).otherwise(F.filter(fields, lambda d: d.isNotNull()))
    return pairs.select(*RACE, "driver_id", "occurrence", F.explode(found).alias("d")).select(*RACE, "driver_id", "occurrence", "d.*")
