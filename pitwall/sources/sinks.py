"""Writers for the job outputs and readers that load them back.

Per-race tables are Parquet partitioned by ``season`` and written with
dynamic partition overwrite, so a rerun replaces exactly the seasons it
produces and leaves every other season in place.  Text exports are CSV with a
header and RFC 4180 quoting (doubled quotes), with white space kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.text import whole_number

SEASON_PARTITION = ["season"]

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_race_partitioned(df: DataFrame, path: str, by: list[str] = SEASON_PARTITION) -> None:
    """Write per-race rows; partitions present in ``df`` replace their stored files.

    Rows are clustered by race first, so each task writes few partition
    folders while one large season still spreads over many tasks.
    """
    cluster = by + [c for c in ("series", "round") if c in df.columns and c not in by]
    (
        df.repartition(*cluster)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def write_result_tables(results: DataFrame, path: str) -> None:
    write_race_partitioned(results, path)


def write_pit_summaries(summary: DataFrame, path: str) -> None:
    write_race_partitioned(summary, path)


def write_drivers(drivers: DataFrame, path: str) -> None:
    """Driver dimension as CSV with header ``DriverId,DriverNumber``; NULL numbers are empty."""
    (
        drivers.select(F.col("driver_id").alias("DriverId"), F.col("driver_number").alias("DriverNumber"))
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .csv(path)
    )


def read_drivers_file(spark: SparkSession, path: str) -> DataFrame:
    """Load a stored driver dimension; a missing path raises an error."""
    raw = (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .schema("DriverId string, DriverNumber string")
        .csv(path)
    )
    return raw.select(F.col("DriverId").alias("driver_id"), whole_number("DriverNumber").alias("driver_number"))


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**_CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)


def write_merged(merged: DataFrame, path: str) -> None:
    """The merged dataset as one headed CSV file set in export order."""
    write_csv(merged.orderBy("series", "season", "round", "driver_id", "row_idx"), path)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
