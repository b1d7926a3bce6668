"""Jobs that explain, compare and complete the race datasets.

Every job takes ``(spark, root)``; see ``pitwall.plans.pages`` for the
conventions on written outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import compare, identity, pitlane, stints, teams, weekend, worklist
from pitwall.operators import payloads as pl
from pitwall.operators import pitstops as ps
from pitwall.operators import reconcile as rc
from pitwall.operators.cleaning import clean_results
from pitwall.plans.pages import RACE, results_table, season_calendar
from pitwall.plans.racing import archive_merge, merge_inputs, merged_table
from pitwall.sources import tables
from pitwall.sources.sizing import stored


def _merged_with_page_columns(spark: SparkSession, root: str) -> DataFrame:
    """Merged rows with the result page's further columns, computed once."""
    return stored(rc.merge_races(*merge_inputs(spark, root), carry=("extra",)), "merged-with-page-columns")


def fetch_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Wiki pages and API requests still to be fetched, as input for the next fetching run."""
    calendar = stored(season_calendar(spark, root), "calendar")
    return worklist.fetch_worklist(calendar, tables.wiki_pages(spark, root), tables.api_payloads(spark, root))


def constructor_standings_by_round(spark: SparkSession, root: str) -> DataFrame:
    """The constructors' championship after each round of every season."""
    return teams.constructor_standings(stored(clean_results(results_table(spark, root), RACE, carry=("extra",)), "cleaned-results"))


def teammate_pit_delta(spark: SparkSession, root: str) -> DataFrame:
    """Median pit-stop times of drivers who share a team, compared race by race."""
    return teams.teammate_deltas(_merged_with_page_columns(spark, root))


def race_stints(spark: SparkSession, root: str) -> DataFrame:
    """Every merged driver's stints, from the laps of the stops and the laps completed."""
    return stints.race_stints(merged_table(spark, root), pl.flatten_pit_stops(tables.api_payloads(spark, root)))


def archive_vs_live_diff(spark: SparkSession, root: str) -> DataFrame:
    """Fields in which an earlier run's files disagree with today's merged dataset."""
    archived, _, _ = archive_merge(tables.race_exports(spark, root), tables.number_rules(spark, root))
    return compare.merged_differences(archived, merged_table(spark, root))


def driver_identity_check(spark: SparkSession, root: str) -> DataFrame:
    """The names that the merge pairs with each driver id, and whether the API lists them."""
    return identity.driver_identities(_merged_with_page_columns(spark, root), pl.flatten_drivers(tables.api_payloads(spark, root)))


def propose_number_rules(spark: SparkSession, root: str) -> DataFrame:
    """Car-number changes that the hand-kept rules should hold, by the result pages."""
    payloads = tables.api_payloads(spark, root)
    listings = stored(pl.flatten_drivers(payloads), "driver-listings")
    return identity.propose_number_rules(results_table(spark, root), listings, pl.drivers_from_payloads(payloads), tables.number_rules(spark, root))


def race_weekend_dataset(spark: SparkSession, root: str) -> DataFrame:
    """One row per car and race weekend: qualifying, sprint, race and pit stops."""
    payloads = tables.api_payloads(spark, root)
    parsed = stored(weekend.weekend_tables(tables.wiki_pages(spark, root)), "weekend-tables")
    return weekend.race_weekends(parsed, pl.flatten_drivers(payloads), stored(ps.pit_summaries(payloads), "summaries"))


def combined_stop_log(spark: SparkSession, root: str) -> DataFrame:
    """Every stop that the API or the live feed knows, with contradictions marked."""
    return pitlane.combined_stop_log(pl.flatten_pit_stops(tables.api_payloads(spark, root)), tables.pit_events(spark, root))


def pit_lane_traffic(spark: SparkSession, root: str) -> DataFrame:
    """How many other cars are in the pit lane when a stop begins."""
    return pitlane.pit_lane_traffic(tables.pit_events(spark, root))
