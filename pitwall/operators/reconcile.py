"""Reconciling pit summaries with cleaned results.

Car numbers change over time, so each pit-summary row first takes the number
in force for its season (an as-of join against effective-dated rules), then
joins the race's result rows on that number.  Leader and lapped times are
computed on the full results of a race before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.text import is_blank, leading_int, url_slug
from pitwall.operators.cleaning import clean_results
from pitwall.sources.sizing import broadcast_if_small, checkpointed, work_dir

RACE = ["series", "season", "round"]
MERGED_COLUMNS = [
    "series",
    "season",
    "round",
    "driver_id",
    "driver_number",
    "n_pitstops",
    "median_pit_s",
    "row_idx",
    "position",
    "laps",
    "time_s",
    "time_kind",
    "status",
    "points",
]


def effective_rules(rules: DataFrame) -> DataFrame:
    """One number per (driver_id, from_season): latest recorded_at, ties to the larger number.

    Rules without a number are ignored; exact repeats collapse.
    """
    return (
        rules.filter(F.col("driver_number").isNotNull())
        .groupBy("driver_id", "from_season")
        .agg(F.max(F.struct("recorded_at", "driver_number")).alias("_w"))
        .select("driver_id", "from_season", F.col("_w.driver_number").alias("driver_number"))
    )


def rule_intervals(rules: DataFrame) -> DataFrame:
    """Rules as half-open season intervals [from_season, to_season) per driver."""
    w = Window.partitionBy("driver_id").orderBy("from_season")
    return effective_rules(rules).withColumn("to_season", F.lead("from_season").over(w))


def apply_number_rules(summary: DataFrame, rules: DataFrame, number_col: str = "driver_number") -> DataFrame:
    """Add ``rule_from_season`` and ``effective_number`` to every summary row.

    The rule in force is the one with the largest from_season not after the
    row's season; rules never expire.  Rules become intervals first, so the
    as-of join is an equi-join on driver id with a range condition and at most
    one match per row (broadcast when the rule table is small, as it is).
    """
    iv = broadcast_if_small(rule_intervals(rules)).alias("r")
    s = summary.alias("s")
    cond = (
        (F.col("s.driver_id") == F.col("r.driver_id"))
        & (F.col("s.season") >= F.col("r.from_season"))
        & (F.col("r.to_season").isNull() | (F.col("s.season") < F.col("r.to_season")))
    )
    return s.join(iv, cond, "left").select(
        "s.*",
        F.col("r.from_season").alias("rule_from_season"),
        F.coalesce(F.col("r.driver_number"), F.col(f"s.{number_col}")).alias("effective_number"),
    )


def driver_number_history(drivers: DataFrame, rules: DataFrame) -> DataFrame:
    """Each driver's car-number intervals: the dimension's number, then each rule."""
    eff = effective_rules(rules)
    ids = drivers.select("driver_id").unionByName(eff.select("driver_id")).distinct()
    base = ids.join(drivers.select("driver_id", "driver_number"), "driver_id", "left").select(
        "driver_id",
        F.lit(0).alias("seq"),
        F.lit(None).cast("int").alias("from_season"),
        F.col("driver_number").alias("number"),
    )
    w = Window.partitionBy("driver_id").orderBy("from_season")
    ruled = eff.select(
        "driver_id",
        F.row_number().over(w).alias("seq"),
        "from_season",
        F.col("driver_number").alias("number"),
    )
    allrows = base.unionByName(ruled)
    w2 = Window.partitionBy("driver_id").orderBy("seq")
    return allrows.select(
        "driver_id",
        F.col("seq").cast("int").alias("seq"),
        "from_season",
        F.lead("from_season").over(w2).alias("to_season"),
        "number",
    )


def race_counts(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(*RACE).agg(F.count("*").alias(name))


def paired_races(summary: DataFrame, results: DataFrame) -> DataFrame:
    """Races present in both sources, with their row counts."""
    return race_counts(summary, "n_pit_rows").join(race_counts(results, "n_result_rows"), RACE)


def unmatched_pit_races(summary: DataFrame, results: DataFrame) -> DataFrame:
    """Races with pit summaries but no extracted results."""
    return race_counts(summary, "n_pit_rows").join(results.select(*RACE), RACE, "left_anti")


def unmatched_result_races(summary: DataFrame, results: DataFrame) -> DataFrame:
    """Races with extracted results but no pit summaries."""
    return race_counts(results, "n_result_rows").join(summary.select(*RACE), RACE, "left_anti")


def numbered_pit_rows(summary: DataFrame, rules: DataFrame) -> DataFrame:
    return apply_number_rules(summary, rules).withColumn("number", F.col("effective_number"))


def merge_races(
    summary: DataFrame, results: DataFrame, rules: DataFrame, truncate_gaps: bool = False, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Join pit summaries to cleaned results within each race by effective car number.

    Results are cleaned over every row of the race first (leader and lapped
    times need the whole race), restricted to races that also have pit
    summaries; NULL numbers never match and duplicates on either side
    multiply, as an inner equi-join does.  Result columns named in ``carry`` are
    added to the merged ones.
    """
    pit = numbered_pit_rows(summary, rules)
    pit_races = pit.select(*RACE).distinct()
    res = results.join(pit_races, RACE, "left_semi")
    cleaned = clean_results(res, RACE, truncate_gaps, carry=("no_raw", *carry)).withColumn("number", leading_int("no_raw"))
    pit = pit.select(
        *RACE,
        "driver_id",
        F.col("effective_number").alias("driver_number"),
        "n_pitstops",
        "median_pit_s",
        "number",
    )
    joined = pit.join(cleaned.drop("no_raw"), RACE + ["number"], "inner")
    return joined.select(*MERGED_COLUMNS, *carry)


def merged_race_details(summary: DataFrame, results: DataFrame, rules: DataFrame) -> DataFrame:
    """Merged rows with driver name, constructor, grid place and the page's further columns.

    Texts stay as extracted; a blank cell and a column that the page lacks are NULL.
    """
    extra = F.coalesce("extra", F.create_map().cast("map<string,string>"))
    cell = lambda header: F.try_element_at(extra, F.lit(header))
    text = lambda header: F.when(~is_blank(cell(header)), cell(header))
    return merge_races(summary, results, rules, carry=("extra",)).select(
        *MERGED_COLUMNS,
        text("Driver").alias("driver"),
        text("Constructor").alias("constructor"),
        leading_int(cell("Grid")).alias("grid"),
        F.map_filter(extra, lambda header, _: ~header.isin("Driver", "Constructor", "Grid")).alias("extra"),
    )


def join_orphans(summary: DataFrame, results: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows of paired races that find no partner with an equal car number."""
    pit = numbered_pit_rows(summary, rules).select(*RACE, F.col("driver_id").alias("ref"), "number")
    res = results.select(
        *RACE, F.col("row_idx").cast("string").alias("ref"), leading_int("no_raw").alias("number")
    )
    races = pit.select(*RACE).distinct().join(res.select(*RACE).distinct(), RACE)
    pit = pit.join(races, RACE, "left_semi")
    res = res.join(races, RACE, "left_semi")
    keys = RACE + ["number"]
    pit_orphans = pit.join(res.select(*keys).filter(F.col("number").isNotNull()).distinct(), keys, "left_anti")
    res_orphans = res.join(pit.select(*keys).filter(F.col("number").isNotNull()).distinct(), keys, "left_anti")
    return pit_orphans.select(F.lit("pit").alias("side"), *RACE, "ref", "number").unionByName(
        res_orphans.select(F.lit("result").alias("side"), *RACE, "ref", "number")
    )


def duplicate_car_numbers(summary: DataFrame, results: DataFrame, rules: DataFrame) -> DataFrame:
    """Race numbers held by two or more rows of one side."""
    res = results.select(*RACE, leading_int("no_raw").alias("number")).withColumn("side", F.lit("result"))
    pit = numbered_pit_rows(summary, rules).select(*RACE, "number").withColumn("side", F.lit("pit"))
    both = res.unionByName(pit).filter(F.col("number").isNotNull())
    return (
        both.groupBy("side", *RACE, "number")
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") >= 2)
    )


def order_merged(merged: DataFrame) -> DataFrame:
    """Export order with a 1-based ``seq``: series, season, round, driver_id, row_idx.

    The rows are range-partitioned and sorted on the export key; each row
    is tagged with its partition and its position inside it, and the tagged
    rows are checkpointed so the tags cannot change if a task is retried.
    ``seq`` is the row's position plus the number of rows in all earlier
    partitions, a running sum over one count per partition.  No step puts
    all rows, or all rows of one race, in a single task.  Rows come out in
    ``seq`` order, partition after partition.
    """
    work_dir(merged.sparkSession)
    order = [*RACE, "driver_id", "row_idx"]
    tagged = (
        merged.select(*order)
        .orderBy(*order)
        .select(
            *order,
            F.spark_partition_id().alias("_part"),
            # The id packs the partition in its upper bits, the position in its lower 33.
            (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias("_pos"),
        )
        .transform(checkpointed)
    )
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return tagged.join(broadcast_if_small(offsets), "_part").select(
        (F.col("_before") + F.col("_pos") + 1).cast("bigint").alias("seq"), *order
    )


def driver_season_standings(merged: DataFrame) -> DataFrame:
    """Rank drivers within each championship season by points, wins, then id."""
    keys = ["series", "season", "driver_id"]
    digits = F.col("position").rlike("^[0-9]+$")
    agg = merged.groupBy(*keys).agg(
        F.count_distinct("round").alias("races"),
        F.sum(F.coalesce("points", F.lit(0.0))).alias("points"),
        F.count_if(F.col("position") == "1").alias("wins"),
        F.min(F.when(digits, F.col("position").try_cast("int"))).alias("best"),
    )
    w = Window.partitionBy("series", "season").orderBy(F.desc("points"), F.desc("wins"), F.asc("driver_id"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def pit_stops_vs_finish(merged: DataFrame) -> DataFrame:
    """Mean finishing position, points and podium share per pit-stop count."""
    classified = merged.filter(F.col("position").rlike("^[0-9]+$"))
    pos = F.col("position").try_cast("int")
    return classified.groupBy("n_pitstops").agg(
        F.count("*").alias("n_rows"),
        F.avg(pos).alias("mean_position"),
        F.avg(F.coalesce("points", F.lit(0.0))).alias("mean_points"),
        F.avg(F.when(pos.isin(1, 2, 3), 1.0).otherwise(0.0)).alias("share_podium"),
    )


def union_races(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Live and archive merged rows by column name, tagged with their source."""
    return live.withColumn("source", F.lit("live")).unionByName(
        archive.withColumn("source", F.lit("archive")), allowMissingColumns=True
    )


def event_name(report_url: Column | str) -> Column:
    """The event a race page describes: its url slug without the leading year."""
    return F.regexp_replace(url_slug(report_url), r"^[0-9]{4}_", "")


def event_pit_cost(calendar: DataFrame, stops: DataFrame) -> DataFrame:
    """Pit-stop cost of each championship event across seasons.

    The calendar (series, season, round, report_url) names each round's
    event; stops (series, season, round, duration_s) come from the API.
    Per series and event: seasons with timed stops, stops, the exact median
    duration over all of them, and ``trend_s_per_season``, the least-squares
    slope of the per-season median against the season (NULL with fewer than
    two seasons).  Both aggregations combine map-side; the calendar has one
    row per round and is broadcast after a row-count check.
    """
    events = calendar.filter(F.col("report_url").isNotNull()).select(
        *RACE, event_name("report_url").alias("event")
    )
    timed = stops.filter(F.col("duration_s").isNotNull()).select(*RACE, "duration_s")
    tagged = timed.join(broadcast_if_small(events), RACE)
    keys = ["series", "event"]
    overall = tagged.groupBy(*keys).agg(
        F.count("*").alias("n_stops"),
        F.median("duration_s").alias("median_s"),
    )
    per_season = tagged.groupBy(*keys, "season").agg(F.median("duration_s").alias("season_median_s"))
    trend = per_season.groupBy(*keys).agg(
        F.count("*").alias("n_seasons"),
        F.regr_slope("season_median_s", F.col("season").cast("double")).alias("trend_s_per_season"),
    )
    cond = [overall[k].eqNullSafe(trend[k]) for k in keys]
    return overall.join(trend, cond).select(
        *[overall[k] for k in keys], "n_seasons", "n_stops", "median_s", "trend_s_per_season"
    )
