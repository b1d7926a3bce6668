"""Readers for the raw input tables, stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WIKI_PAGES = "wiki_pages"
API_PAYLOADS = "api_payloads"
PIT_EVENTS = "pit_events"
RACE_FILES = "race_files"
RACE_EXPORTS = "race_exports"
NUMBER_RULES = "number_rules"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def wiki_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WIKI_PAGES)


def api_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, API_PAYLOADS)


def pit_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PIT_EVENTS)


def race_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RACE_FILES)


def race_exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RACE_EXPORTS)


def number_rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, NUMBER_RULES)
