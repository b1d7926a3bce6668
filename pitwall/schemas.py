"""Declared schemas of the tables the jobs write and read back."""

from __future__ import annotations

from pyspark.sql import types as T

RESULT_ROWS = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("pos_raw", T.StringType()),
        T.StructField("no_raw", T.StringType()),
        T.StructField("laps_raw", T.StringType()),
        T.StructField("time_raw", T.StringType()),
        T.StructField("points_raw", T.StringType()),
        T.StructField("extra", T.MapType(T.StringType(), T.StringType())),
    ]
)

PIT_SUMMARY = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("driver_id", T.StringType()),
        T.StructField("n_pitstops", T.LongType()),
        T.StructField("median_pit_s", T.DoubleType()),
        T.StructField("driver_number", T.IntegerType()),
    ]
)

MERGED = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("driver_id", T.StringType()),
        T.StructField("driver_number", T.IntegerType()),
        T.StructField("n_pitstops", T.LongType()),
        T.StructField("median_pit_s", T.DoubleType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("position", T.StringType()),
        T.StructField("laps", T.IntegerType()),
        T.StructField("time_s", T.DoubleType()),
        T.StructField("time_kind", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("points", T.DoubleType()),
    ]
)

def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
