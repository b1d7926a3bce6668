"""Cleaning of extracted race results.

Input rows carry the race key, ``row_idx`` and the raw fields ``pos_raw``,
``no_raw``, ``laps_raw``, ``time_raw`` and ``points_raw``.  Per-row parsing is
plain column expressions; the two per-race scalars (leader time, largest
time) come from one grouped aggregation over the race key, computed before
any join so that rows which later find no partner still count.  The
aggregation is combined map-side and yields one row per race, which is
joined back (broadcast when its row count is within bound), so a race with
a very large share of all rows never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.text import collapse_ws, leading_int, strip_ws
from pitwall.functions.timing import (
    laps_value,
    points_value,
    position_value,
    time_fields,
    truncated_gap_parts,
)
from pitwall.sources.sizing import broadcast_if_small

RACE = ["series", "season", "round"]


def clean_points(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys, "row_idx", points_value("points_raw").alias("points"))


def clean_positions(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys, "row_idx", position_value("pos_raw").alias("position"))


def classify_race_times(df: DataFrame, keys: list[str]) -> DataFrame:
    """Kind of each Time/Retired cell with its parsed clock, gap or laps down."""
    f = time_fields("time_raw")
    return df.select(
        *keys,
        "row_idx",
        f["time_kind"].alias("time_kind"),
        (f["clock_ms"] / 1000.0).alias("clock_s"),
        (f["gap_ms"] / 1000.0).alias("gap_s"),
        f["laps_down"].alias("laps_down"),
        f["status"].alias("status"),
    )


def with_parsed_fields(df: DataFrame) -> DataFrame:
    f = time_fields("time_raw")
    return df.withColumns(
        {
            "position": position_value("pos_raw"),
            "points": points_value("points_raw"),
            "laps": laps_value("laps_raw"),
            "time_kind": f["time_kind"],
            "clock_ms": f["clock_ms"],
            "gap_ms": f["gap_ms"],
            "status": f["status"],
        }
    )


def join_race_scalars(rows: DataFrame, scalars: DataFrame, keys: list[str]) -> DataFrame:
    """Attach one-row-per-race columns to every row of the race; NULL keys match NULL keys."""
    values = [c for c in scalars.columns if c not in keys]
    sc = broadcast_if_small(scalars.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *values))
    cond = [rows[k].eqNullSafe(sc[f"_k_{k}"]) for k in keys]
    return rows.join(sc, cond, "left").drop(*[f"_k_{k}" for k in keys])


def race_leader_times(results: DataFrame, keys: list[str] = RACE) -> DataFrame:
    """Per race: the first row at position 1 and its clock time in seconds."""
    p = with_parsed_fields(results).select(*keys, "row_idx", "position", "clock_ms")
    return p.groupBy(*keys).agg(
        F.min(F.when(F.col("position") == "1", F.col("row_idx"))).alias("leader_row_idx"),
        (F.min_by("clock_ms", F.when(F.col("position") == "1", F.col("row_idx"))) / 1000.0).alias("leader_time_s"),
    )


def clean_results(
    results: DataFrame, keys: list[str] = RACE, truncate_gaps: bool = False, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Positions, points, laps and race times in seconds for every result row.

    A gap is added to the leader's clock; a lapped car gets the race's largest
    clock or gap time.  With ``truncate_gaps`` gap seconds are cut the way the
    original tool cut them (three characters of the seconds text, and gaps
    with hours counted as lapped).  Columns named in ``carry`` pass through.
    """
    p = with_parsed_fields(results)
    if truncate_gaps:
        cut_ms, as_lapped = truncated_gap_parts(strip_ws("time_raw"))
        p = p.withColumn(
            "time_kind_eff", F.when((F.col("time_kind") == "gap") & as_lapped, "lapped").otherwise(F.col("time_kind"))
        ).withColumn("gap_ms", F.when(F.col("time_kind_eff") == "gap", cut_ms))
    else:
        p = p.withColumn("time_kind_eff", F.col("time_kind"))
    kind = F.col("time_kind_eff")
    scalars = (
        p.groupBy(*keys)
        .agg(
            F.min_by("clock_ms", F.when(F.col("position") == "1", F.col("row_idx"))).alias("leader_ms"),
            F.max(F.when(kind == "clock", F.col("clock_ms"))).alias("_max_clock"),
            F.max(F.when(kind == "gap", F.col("gap_ms"))).alias("_max_gap"),
        )
        .select(
            *keys,
            "leader_ms",
            # The largest own time: a clock time, or the leader's clock plus a gap.
            F.greatest("_max_clock", F.col("leader_ms") + F.col("_max_gap")).alias("max_ms"),
        )
    )
    p = join_race_scalars(p, scalars, keys)
    own_ms = F.when(kind == "clock", F.col("clock_ms")).when(kind == "gap", F.col("leader_ms") + F.col("gap_ms"))
    p = p.withColumn("own_ms", own_ms)
    time_ms = F.when(F.col("time_kind_eff") == "lapped", F.col("max_ms")).otherwise(F.col("own_ms"))
    return p.select(
        *keys,
        "row_idx",
        "position",
        "laps",
        (time_ms / 1000.0).alias("time_s"),
        "time_kind",
        "status",
        "points",
        *carry,
    )


def result_number(df: DataFrame) -> DataFrame:
    """The car number of a result row: leading digits of ``no_raw``."""
    return df.withColumn("number", leading_int("no_raw"))


def race_result_summary(cleaned: DataFrame, keys: list[str] = RACE) -> DataFrame:
    """Per race: entries, finishers, lapped cars, retirements, times and points."""
    digits = F.col("position").rlike("^[0-9]+$")
    return cleaned.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.coalesce(digits, F.lit(False))).alias("n_classified"),
        F.count_if(F.col("time_kind") == "lapped").alias("n_lapped"),
        F.count_if(F.col("time_kind") == "status").alias("n_status"),
        F.min_by(
            F.when(F.col("time_kind") == "clock", F.col("time_s")),
            F.when(F.col("position") == "1", F.col("row_idx")),
        ).alias("winner_time_s"),
        F.max("time_s").alias("max_time_s"),
        F.sum(F.coalesce("points", F.lit(0.0))).alias("total_points"),
    )


def retirement_reasons_by_season(cleaned: DataFrame) -> DataFrame:
    """Status reasons per season, case and spacing variants merged."""
    return (
        cleaned.filter(F.col("time_kind") == "status")
        .withColumn("reason", F.lower(collapse_ws("status")))
        .groupBy("season", "reason")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("series", "round").alias("n_races"))
    )
