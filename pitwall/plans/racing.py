"""Jobs over API payloads, the live feed, number rules and the merged dataset.

Every job takes ``(spark, root)``; see ``pitwall.plans.pages`` for the
conventions on written outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators import payloads as pl
from pitwall.operators import pitstops as ps
from pitwall.operators import reconcile as rc
from pitwall.plans.pages import RACE, extract_results, extraction_report_of, results_table, season_calendar
from pitwall.sources import archive, sinks, tables
from pitwall.sources.season_table import SeasonTable
from pitwall.sources.sizing import run_dir, stored, work_dir


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return tables.api_payloads(spark, root)


def _events(spark: SparkSession, root: str) -> DataFrame:
    return tables.pit_events(spark, root)


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return tables.number_rules(spark, root)


# ---------------------------------------------------------------- payloads


def flatten_drivers(spark: SparkSession, root: str) -> DataFrame:
    return pl.flatten_drivers(_payloads(spark, root))


def drivers_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build, write and reload the driver dimension (header ``DriverId,DriverNumber``)."""
    out = out or run_dir(spark, "drivers")
    sinks.write_drivers(pl.drivers_from_payloads(_payloads(spark, root)), out)
    return sinks.read_drivers_file(spark, out)


def drivers_from_payloads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Driver dimension; also writes it and the report of malformed listing pages."""
    out = out or run_dir(spark, "drivers_from_payloads")
    payloads = _payloads(spark, root)
    sinks.write_drivers(pl.drivers_from_payloads(payloads), f"{out}/drivers")
    sinks.write_parquet(pl.malformed_driver_pages(payloads), f"{out}/malformed_pages")
    return sinks.read_drivers_file(spark, f"{out}/drivers")


def write_drivers(spark: SparkSession, root: str) -> DataFrame:
    return drivers_dimension(spark, root)


def read_drivers_file(spark: SparkSession, root: str) -> DataFrame:
    return drivers_dimension(spark, root)


def driver_listing_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return pl.driver_listing_conflicts(_payloads(spark, root))


def season_rounds(spark: SparkSession, root: str) -> DataFrame:
    return pl.season_rounds(_payloads(spark, root))


def flatten_pit_stops(spark: SparkSession, root: str) -> DataFrame:
    return pl.flatten_pit_stops(_payloads(spark, root))


def payload_report(spark: SparkSession, root: str) -> DataFrame:
    return pl.payload_report(_payloads(spark, root))


def latest_payload_fetches(spark: SparkSession, root: str) -> DataFrame:
    return pl.latest_payload_fetches(_payloads(spark, root))


def api_pit_totals_check(spark: SparkSession, root: str) -> DataFrame:
    return pl.api_pit_totals_check(_payloads(spark, root))


def summaries(spark: SparkSession, root: str) -> DataFrame:
    """Pit summaries for the default seasons, computed without writing."""
    return ps.pit_summaries(_payloads(spark, root))


def pit_summaries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per race and driver summaries; writes them by season plus the payload report."""
    out = out or run_dir(spark, "pit_summaries")
    payloads = _payloads(spark, root)
    sinks.write_pit_summaries(ps.pit_summaries(payloads), f"{out}/summaries")
    sinks.write_parquet(pl.payload_report(payloads), f"{out}/payload_report")
    return read_summaries(spark, f"{out}/summaries")


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.PIT_SUMMARY).parquet(path).select(*schemas.names(schemas.PIT_SUMMARY))


def write_pit_summaries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "write_pit_summaries")
    summary = summaries(spark, root)
    sinks.write_pit_summaries(summary, out)
    return read_summaries(spark, out)


def driver_pit_profile(spark: SparkSession, root: str) -> DataFrame:
    return ps.driver_pit_profile(_payloads(spark, root))


def race_pit_activity(spark: SparkSession, root: str) -> DataFrame:
    return ps.race_pit_activity(_payloads(spark, root))


def fastest_stops_per_race(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return ps.fastest_stops_per_race(_payloads(spark, root), k)


def unknown_driver_stops(spark: SparkSession, root: str) -> DataFrame:
    return ps.unknown_driver_stops(_payloads(spark, root))


def approx_pit_duration_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile stop durations per championship season.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    sketches map-side; at ``accuracy`` 10000 the rank error is 0.01%.
    """
    stops = pl.flatten_pit_stops(_payloads(spark, root)).filter(F.col("duration_s").isNotNull())
    q = F.percentile_approx("duration_s", [0.1, 0.5, 0.9], accuracy)
    return (
        stops.groupBy("series", "season")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select(
            "series",
            "season",
            "n",
            F.col("q")[0].alias("p10_s"),
            F.col("q")[1].alias("p50_s"),
            F.col("q")[2].alias("p90_s"),
        )
    )


# ---------------------------------------------------------------- live feed (batch)


def feed_pit_summary(spark: SparkSession, root: str) -> DataFrame:
    return ps.feed_pit_summary(_events(spark, root))


def feed_vs_api_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return ps.feed_vs_api_reconciliation(_events(spark, root), _payloads(spark, root))


def approx_distinct_drivers_per_season(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Messages and an HyperLogLog++ estimate of distinct drivers per season."""
    ev = _events(spark, root).filter(F.col("driver_id").isNotNull())
    return ev.groupBy("season").agg(
        F.count("*").alias("n_messages"),
        F.approx_count_distinct("driver_id", rsd).cast("double").alias("n_drivers_est"),
    )


# ---------------------------------------------------------------- numbers and merge


def apply_number_rules(spark: SparkSession, root: str) -> DataFrame:
    s = rc.apply_number_rules(summaries(spark, root), _rules(spark, root))
    return s.select(
        *RACE,
        "driver_id",
        F.col("driver_number").alias("api_number"),
        "rule_from_season",
        "effective_number",
    )


def driver_number_history(spark: SparkSession, root: str) -> DataFrame:
    drivers = pl.drivers_from_payloads(_payloads(spark, root))
    return rc.driver_number_history(drivers, _rules(spark, root))


def paired_races(spark: SparkSession, root: str) -> DataFrame:
    return rc.paired_races(*merge_inputs(spark, root)[:2])


def unmatched_pit_races(spark: SparkSession, root: str) -> DataFrame:
    return rc.unmatched_pit_races(*merge_inputs(spark, root)[:2])


def unmatched_result_races(spark: SparkSession, root: str) -> DataFrame:
    return rc.unmatched_result_races(*merge_inputs(spark, root)[:2])


def merge_inputs(spark: SparkSession, root: str, seasons=pl.DEFAULT_SEASONS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pit summaries, result rows and number rules.

    The first two are computed once and stored, since a merge reads them several
    times: for size checks, for the races both cover, and for each output.
    """
    summary = stored(ps.pit_summaries(_payloads(spark, root), seasons), "summaries")
    return summary, stored(results_table(spark, root), "results"), _rules(spark, root)


def merged_table(spark: SparkSession, root: str, truncate_gaps: bool = False) -> DataFrame:
    """The merged dataset from the raw tables."""
    return rc.merge_races(*merge_inputs(spark, root), truncate_gaps)


def merge_races(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merged rows; writes them in export order plus the two unmatched race lists."""
    out = out or run_dir(spark, "merge_races")
    summary, results, rules = merge_inputs(spark, root)
    sinks.write_merged(rc.merge_races(summary, results, rules), f"{out}/merged")
    sinks.write_parquet(rc.unmatched_pit_races(summary, results), f"{out}/pit_only_races")
    sinks.write_parquet(rc.unmatched_result_races(summary, results), f"{out}/results_only_races")
    return sinks.read_csv(spark, f"{out}/merged", schemas.MERGED)


def season_backfill(spark: SparkSession, root: str, seasons=(2016, 2017, 2018), out: str | None = None) -> DataFrame:
    """Build the merged table for the default seasons, then add the given ones to it."""
    table = SeasonTable(spark, f"{out or run_dir(spark, 'season_backfill')}/merged", schemas.MERGED)
    table.replace(merged_table(spark, root))
    backfill_seasons(spark, root, table, seasons)
    return table.read()


def backfill_seasons(spark: SparkSession, root: str, table: SeasonTable, seasons) -> list[int]:
    """Merge the given seasons (years as numbers or text) into the stored table and leave all others as they are.

    Whatever the table holds for a given season is replaced.  Returns, and writes
    to ``seasons-without-data`` beside the table, the given seasons for which no
    championship has a usable last-round answer; they hold no rows afterwards.
    """
    seasons = sorted({int(s) for s in seasons})
    answered = pl.season_rounds(_payloads(spark, root), seasons).select("season").distinct().collect()
    missing = sorted(set(seasons) - {r.season for r in answered})
    table.replace(rc.merge_races(*merge_inputs(spark, root, seasons)), seasons)
    sinks.write_parquet(spark.createDataFrame([(s,) for s in missing], "season int"), f"{table.path}-seasons-without-data")
    return missing


def merged_race_details(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The merged dataset with what the result page says about each car, written by season."""
    out = out or run_dir(spark, "merged_race_details")
    details = rc.merged_race_details(*merge_inputs(spark, root))
    sinks.write_race_partitioned(details, out)
    return spark.read.schema(details.schema).parquet(out).select(*details.columns)


def write_merged(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "write_merged")
    sinks.write_merged(merged_table(spark, root), out)
    return sinks.read_csv(spark, out, schemas.MERGED)


def order_merged(spark: SparkSession, root: str) -> DataFrame:
    return rc.order_merged(merged_table(spark, root))


def join_orphans(spark: SparkSession, root: str) -> DataFrame:
    return rc.join_orphans(*merge_inputs(spark, root))


def duplicate_car_numbers(spark: SparkSession, root: str) -> DataFrame:
    return rc.duplicate_car_numbers(*merge_inputs(spark, root))


def driver_season_standings(spark: SparkSession, root: str) -> DataFrame:
    return rc.driver_season_standings(merged_table(spark, root))


def pit_stops_vs_finish(spark: SparkSession, root: str) -> DataFrame:
    return rc.pit_stops_vs_finish(merged_table(spark, root))


def event_pit_cost(spark: SparkSession, root: str) -> DataFrame:
    """Median stop time per championship event across seasons, with its trend."""
    return rc.event_pit_cost(season_calendar(spark, root), pl.flatten_pit_stops(_payloads(spark, root)))


# ---------------------------------------------------------------- archive


def _files(spark: SparkSession, root: str) -> DataFrame:
    return tables.race_files(spark, root)


def scan_race_files(spark: SparkSession, root: str) -> DataFrame:
    return archive.scan_race_files(_files(spark, root))


def read_pit_summary_files(spark: SparkSession, root: str) -> DataFrame:
    return archive.read_pit_summary_files(_files(spark, root))


def read_result_files(spark: SparkSession, root: str) -> DataFrame:
    return archive.read_result_files(_files(spark, root))


def archive_merge(files: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge an archive: ``(merged, api_only_files, wiki_only_files)``.

    Only ``API_*.csv`` and ``WIKI_*.csv`` names take part.  Files are paired by
    their paths, whether or not they hold any row; when a round has two result
    files the greater path wins.
    """
    named = F.regexp_extract("path", r"^data/[^/]+/[^/]+/((?:API|WIKI)_[^/]*\.csv)$", 1)
    files = files.filter(named != "")
    listed = archive.scan_race_files(files)
    api_files = listed.filter(F.col("source") == "API").select(*RACE, "path")
    wiki_files = listed.filter(F.col("source") == "WIKI").select(*RACE, "path")
    best = wiki_files.groupBy(*RACE).agg(F.max("path").alias("path"))
    chosen = files.join(best.select("path").unionByName(api_files.select("path")), "path", "left_semi")
    wiki = archive.read_result_files(chosen).withColumnRenamed("line_no", "row_idx")
    merged = rc.merge_races(archive.read_pit_summary_files(chosen), wiki, rules)
    api_only = api_files.join(wiki_files.select(*RACE), RACE, "left_anti")
    wiki_only = wiki_files.join(api_files.select(*RACE), RACE, "left_anti")
    return merged, api_only, wiki_only


def archive_merge_from_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "archive_merge_from_files")
    merged, api_only, wiki_only = archive_merge(_files(spark, root), _rules(spark, root))
    sinks.write_parquet(api_only, f"{out}/api_only_files")
    sinks.write_parquet(wiki_only, f"{out}/wiki_only_files")
    sinks.write_race_partitioned(merged, f"{out}/merged")
    return spark.read.schema(schemas.MERGED).parquet(f"{out}/merged").select(*schemas.names(schemas.MERGED))


def archive_folder_merge(spark: SparkSession, folder: str, rules: DataFrame, out: str | None = None) -> DataFrame:
    """Merge a folder of per-race CSV files and list the files that found no partner.

    The merged table is written as CSV with a header.  A folder that doesn't
    exist is an error.
    """
    out = out or run_dir(spark, "archive_folder_merge")
    merged, api_only, wiki_only = archive_merge(stored(archive.read_archive_dir(spark, folder), "archive-files"), rules)
    sinks.write_parquet(api_only, f"{out}/api_only_files")
    sinks.write_parquet(wiki_only, f"{out}/wiki_only_files")
    sinks.write_merged(merged, f"{out}/merged")
    return sinks.read_csv(spark, f"{out}/merged", schemas.MERGED)


def union_races(spark: SparkSession, root: str) -> DataFrame:
    live = merged_table(spark, root)
    arch, _, _ = archive_merge(_files(spark, root), _rules(spark, root))
    return rc.union_races(live, arch).select("source", *schemas.names(schemas.MERGED))


# ---------------------------------------------------------------- whole job


def race_dataset_end_to_end(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pages, payloads and rules to the merged dataset, every stage written.

    Stages run in order and each later stage reads what the earlier ones
    wrote: result rows, driver dimension, pit summaries, then the merge.  All
    writes overwrite, so a rerun on the same inputs rewrites the same output.
    """
    out = out or run_dir(spark, "race_dataset")
    work_dir(spark)
    ex = extract_results(spark, tables.wiki_pages(spark, root))
    sinks.write_result_tables(ex.results, f"{out}/results")
    sinks.write_parquet(extraction_report_of(ex), f"{out}/extraction_report")

    payloads = _payloads(spark, root)
    sinks.write_drivers(pl.drivers_from_payloads(payloads), f"{out}/drivers")
    drivers = sinks.read_drivers_file(spark, f"{out}/drivers")
    sinks.write_pit_summaries(ps.pit_summaries(payloads, drivers=drivers), f"{out}/pit_summaries")
    sinks.write_parquet(pl.payload_report(payloads), f"{out}/payload_report")

    results = spark.read.schema(schemas.RESULT_ROWS).parquet(f"{out}/results")
    summary = read_summaries(spark, f"{out}/pit_summaries")
    merged = rc.merge_races(summary, results, _rules(spark, root))
    sinks.write_merged(merged, f"{out}/merged")
    sinks.write_parquet(rc.unmatched_pit_races(summary, results), f"{out}/pit_only_races")
    sinks.write_parquet(rc.unmatched_result_races(summary, results), f"{out}/results_only_races")
    return sinks.read_csv(spark, f"{out}/merged", schemas.MERGED)

