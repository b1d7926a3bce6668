"""Flattening of results-API payloads.

Input is an ``api_payloads``-shaped DataFrame (``payload_id, endpoint,
series, season, round, page_offset, status, fetched_at, body``).  Bodies are
parsed once with ``try_parse_json`` (NULL when the text is not JSON) and the
needed fields are read from the variant; only typed, projected fields are
shuffled, never raw bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.text import strip_ws, whole_number
from pitwall.functions.timing import stop_duration_s

DEFAULT_SEASONS = tuple(range(2019, 2024))

STOPS_TYPE = "array<struct<driverId:string,lap:string,stop:string,time:string,duration:string>>"
DRIVERS_TYPE = "array<struct<driverId:string,permanentNumber:string,givenName:string,familyName:string>>"


def _doc() -> Column:
    return F.try_parse_json("body")


def _get(path: str, type_: str) -> Column:
    return F.try_variant_get(F.col("doc"), path, type_)


def with_doc(payloads: DataFrame, endpoint: str) -> DataFrame:
    """Rows of one endpoint with the parsed body as ``doc`` and a ``usable`` flag."""
    return (
        payloads.filter(F.col("endpoint") == endpoint)
        .withColumn("doc", _doc())
        .withColumn("usable", F.coalesce((F.col("status") == 200) & F.col("doc").isNotNull(), F.lit(False)))
    )


def latest_usable(df: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Per page key, the usable fetch with the greatest fetched_at, ties to the larger payload_id."""
    order = F.struct("fetched_at", "payload_id")
    return (
        df.filter("usable")
        .groupBy(*keys)
        .agg(F.max_by(F.struct("payload_id", "fetched_at", *value_cols), order).alias("_w"))
        .select(*keys, "_w.*")
    )


# ---------------------------------------------------------------- drivers


def flatten_drivers(payloads: DataFrame) -> DataFrame:
    """One row per listed driver entry of the latest usable fetch of each listing page."""
    d = with_doc(payloads, "drivers").withColumn("drivers", _get("$.MRData.DriverTable.Drivers", DRIVERS_TYPE))
    pages = latest_usable(d, ["series", "page_offset"], ["drivers"])
    e = F.col("e")
    return pages.select(
        "series", "page_offset", "fetched_at", F.posexplode("drivers").alias("pos", "e")
    ).select(
        "series",
        "page_offset",
        F.col("pos").cast("int").alias("pos"),
        e["driverId"].alias("driver_id"),
        e["permanentNumber"].alias("permanent_number"),
        e["givenName"].alias("given_name"),
        e["familyName"].alias("family_name"),
        "fetched_at",
    )


def driver_entries(payloads: DataFrame) -> DataFrame:
    """Every entry of every usable drivers payload, with its ordering fields."""
    d = with_doc(payloads, "drivers").filter("usable")
    e = F.col("e")
    return d.select(
        "payload_id",
        "fetched_at",
        "page_offset",
        F.posexplode(_get("$.MRData.DriverTable.Drivers", DRIVERS_TYPE)).alias("pos", "e"),
    ).select(
        "payload_id",
        "fetched_at",
        "page_offset",
        "pos",
        e["driverId"].alias("driver_id"),
        e["permanentNumber"].alias("permanent_number"),
    )


def drivers_from_payloads(payloads: DataFrame) -> DataFrame:
    """Driver dimension: driver id to permanent number, the entry seen last winning.

    Entries are ordered by fetched_at, page_offset, then position in the page;
    the winning entry's number counts even when it is absent.
    """
    order = F.struct("fetched_at", "page_offset", "pos", "payload_id")
    return (
        driver_entries(payloads)
        .filter(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(F.max_by("permanent_number", order).alias("permanent_number"))
        .select("driver_id", whole_number("permanent_number").alias("driver_number"))
    )


def malformed_driver_pages(payloads: DataFrame) -> DataFrame:
    """Drivers listing pages whose every status-200 body fails to parse."""
    d = with_doc(payloads, "drivers").filter(F.col("status") == 200)
    return (
        d.groupBy("series", "page_offset")
        .agg(F.count_if(F.col("doc").isNotNull()).alias("n_ok"))
        .filter(F.col("n_ok") == 0)
        .select("series", "page_offset")
    )


def driver_listing_conflicts(payloads: DataFrame) -> DataFrame:
    """Drivers listed more than once with different permanent numbers."""
    entries = flatten_drivers(payloads).filter(F.col("driver_id").isNotNull())
    marker = F.coalesce(F.concat(F.lit("v:"), F.col("permanent_number")), F.lit("absent"))
    grouped = (
        entries.groupBy("driver_id")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_distinct(marker).alias("n_values"),
            F.array_sort(F.collect_set("permanent_number")).alias("numbers"),
            F.bool_or(F.col("permanent_number").isNull()).alias("has_missing"),
        )
        .filter((F.col("n_entries") >= 2) & (F.col("n_values") >= 2))
    )
    dim = drivers_from_payloads(payloads)
    return grouped.join(dim, "driver_id", "left").select(
        "driver_id", "n_entries", "numbers", "has_missing", F.col("driver_number").alias("kept_number")
    )


# ---------------------------------------------------------------- rounds and stops


def season_rounds(payloads: DataFrame, seasons=DEFAULT_SEASONS) -> DataFrame:
    """Rounds 1..n of each listed season from its latest usable last-round answer."""
    d = with_doc(payloads, "last_round").withColumn("n_text", _get("$.MRData.RaceTable.round", "string"))
    latest = latest_usable(d, ["series", "season"], ["n_text"])
    n = strip_ws("n_text").try_cast("int")
    return (
        latest.filter(F.col("season").isin(list(seasons)))
        .withColumn("n", n)
        .filter(F.col("n") >= 1)
        .select("series", "season", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("round"))
    )


def pit_pages(payloads: DataFrame) -> DataFrame:
    """Latest usable fetch of every pit-stop page with its stops and announced total."""
    d = with_doc(payloads, "pitstops").withColumns(
        {
            "stops": _get("$.MRData.RaceTable.Races[0].PitStops", STOPS_TYPE),
            "n_races": _get("$.MRData.RaceTable.Races", "array<variant>"),
            "total_text": _get("$.MRData.total", "string"),
        }
    )
    d = d.withColumn("has_races", F.coalesce(F.size("n_races") > 0, F.lit(False))).drop("n_races")
    return latest_usable(d, ["series", "season", "round", "page_offset"], ["stops", "has_races", "total_text"])


def flatten_pit_stops(payloads: DataFrame) -> DataFrame:
    """One row per stop of the latest usable fetch of every pit-stop page."""
    return explode_stops(pit_pages(payloads))


def explode_stops(pages: DataFrame) -> DataFrame:
    """One row per element of each page's ``stops`` array, typed and parsed."""
    s = F.col("s")
    return pages.select(
        "series", "season", "round", "page_offset", F.posexplode("stops").alias("pos", "s")
    ).select(
        "series",
        "season",
        "round",
        "page_offset",
        F.col("pos").cast("int").alias("pos"),
        s["driverId"].alias("driver_id"),
        s["lap"].try_cast("int").alias("lap"),
        s["stop"].try_cast("int").alias("stop"),
        s["time"].alias("time_of_day"),
        s["duration"].alias("duration_raw"),
        stop_duration_s(s["duration"]).alias("duration_s"),
    )


def api_pit_totals_check(payloads: DataFrame) -> DataFrame:
    """Per race, compare the stops gathered over all pages with the announced total."""
    pages = pit_pages(payloads)
    race = ["series", "season", "round"]
    per_race = pages.groupBy(*race).agg(
        F.count("*").alias("n_pages"),
        F.bool_or("has_races").alias("any_races"),
        F.min_by("total_text", "page_offset").alias("total_text"),
        F.sum(F.coalesce(F.size("stops"), F.lit(0))).alias("collected"),
    )
    announced = strip_ws("total_text").try_cast("bigint")
    return per_race.filter("any_races").select(
        *race,
        announced.alias("announced"),
        F.col("collected").cast("bigint").alias("collected"),
        F.col("n_pages").cast("bigint").alias("n_pages"),
        F.coalesce(announced == F.col("collected"), F.lit(False)).alias("complete"),
    )


def latest_payload_fetches(payloads: DataFrame) -> DataFrame:
    """Per API page key: fetch counts, failures and the payload jobs should use."""
    keys = ["endpoint", "series", "season", "round", "page_offset"]
    ok = F.coalesce((F.col("status") == 200) & _doc().isNotNull(), F.lit(False))
    once = payloads.select(*keys, "payload_id", "fetched_at", ok.alias("ok")).dropDuplicates(["payload_id"])
    order = F.struct("fetched_at", "payload_id")
    use = F.when(F.col("ok"), order)
    return (
        once.groupBy(*keys)
        .agg(
            F.count("*").alias("n_fetches"),
            F.count_if(~F.col("ok")).alias("n_failed"),
            F.max_by(use, use).alias("_use"),
        )
        .select(
            *keys,
            "n_fetches",
            "n_failed",
            F.col("_use.payload_id").alias("use_payload_id"),
            F.col("_use.fetched_at").alias("use_fetched_at"),
        )
    )


def payload_report(payloads: DataFrame, seasons=DEFAULT_SEASONS) -> DataFrame:
    """Expected payloads that are missing, failed, malformed or empty, one reason each."""
    seasons = list(seasons)
    race = ["series", "season", "round"]
    null_int = F.lit(None).cast("int")

    lr = with_doc(payloads, "last_round")
    usable_seasons = lr.filter("usable").select("series", "season").distinct()
    seen = payloads.filter(F.col("season").isin(seasons)).select("series", "season").distinct()
    season_missing = seen.join(usable_seasons, ["series", "season"], "left_anti").select(
        F.lit("last_round").alias("endpoint"),
        "series",
        "season",
        null_int.alias("round"),
        null_int.alias("page_offset"),
        F.lit("season_missing").alias("reason"),
    )

    rounds = season_rounds(payloads, seasons)
    ps = with_doc(payloads, "pitstops")
    per_round = ps.groupBy(*race).agg(
        F.bool_or("usable").alias("any_usable"),
        F.bool_or(F.col("status") != 200).alias("any_http_error"),
        F.bool_or((F.col("status") == 200) & F.col("doc").isNull()).alias("any_malformed"),
    )
    failed = (
        rounds.join(per_round, race, "left")
        .filter(~F.coalesce(F.col("any_usable"), F.lit(False)))
        .select(
            F.lit("pitstops").alias("endpoint"),
            *race,
            null_int.alias("page_offset"),
            F.when(F.col("any_http_error"), "http_error")
            .when(F.col("any_malformed"), "malformed")
            .otherwise("missing")
            .alias("reason"),
        )
    )
    first_pages = pit_pages(payloads).filter((F.col("page_offset") == 0) & ~F.col("has_races"))
    empty = first_pages.join(rounds, race, "left_semi").select(
        F.lit("pitstops").alias("endpoint"), *race, null_int.alias("page_offset"), F.lit("empty").alias("reason")
    )
    bad_drivers = malformed_driver_pages(payloads).select(
        F.lit("drivers").alias("endpoint"),
        "series",
        null_int.alias("season"),
        null_int.alias("round"),
        "page_offset",
        F.lit("malformed").alias("reason"),
    )
    return season_missing.unionByName(failed).unionByName(empty).unionByName(bad_drivers)
