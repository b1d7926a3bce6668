"""Jobs over fetched wiki pages: extraction, calendar, results and cleaning.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
raw tables, and returns a DataFrame.  Jobs that must write do so under a new
folder in the session's checkpoint directory (or a folder passed in) and
return what they wrote, read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.functions.text import collapse_ws
from pitwall.operators import cleaning, html
from pitwall.sources import sinks, tables
from pitwall.sources.sizing import checkpointed, run_dir, work_dir

RACE = ["series", "season", "round"]
RAW_FIELDS = ["pos_raw", "no_raw", "laps_raw", "time_raw", "points_raw", "extra"]


@dataclass
class Extraction:
    """Intermediate tables of one extraction run."""

    parsed: DataFrame
    calendar: DataFrame
    chosen: DataFrame
    results: DataFrame


def extract_results(spark: SparkSession, pages: DataFrame) -> Extraction:
    """Calendar, chosen classification tables and result rows from a page corpus.

    The parse of each url's latest successful fetch, narrowed to calendar and
    result-candidate tables, is computed once, checkpointed and read by both
    branches.
    """
    work_dir(spark)
    return extraction_of(html.latest_job_tables(pages).transform(checkpointed))


def extraction_of(parsed: DataFrame) -> Extraction:
    """The same from tables that were parsed before; ``parsed`` has one row per url."""
    calendar = html.season_calendar(parsed)
    chosen = html.race_classification_tables(parsed)
    rows = html.classification_rows(chosen).withColumnRenamed("url", "report_url")
    results = calendar.join(rows, "report_url", "inner").select(
        *RACE, F.col("report_url").alias("url"), "row_idx", *RAW_FIELDS
    )
    return Extraction(parsed, calendar, chosen, results)


def extraction_report_of(ex: Extraction) -> DataFrame:
    """One reason per calendar round that yields no result rows."""
    missing = ex.calendar.join(ex.results.select(*RACE).distinct(), RACE, "left_anti")
    flags = ex.parsed.select(
        F.col("url").alias("report_url"),
        F.lit(True).alias("fetched"),
        "has_wikitable",
        F.exists("tables", html.is_result_candidate).alias("has_candidate"),
    )
    j = missing.join(flags, "report_url", "left")
    reason = (
        F.when(F.col("report_url").isNull(), "no_link")
        .when(F.col("fetched").isNull(), "missing_page")
        .when(~F.col("has_wikitable"), "no_table")
        .when(~F.col("has_candidate"), "no_matching_table")
        .otherwise("empty_table")
    )
    return j.select(*RACE, F.coalesce("report_url", "season_url").alias("url"), reason.alias("reason"))


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return tables.wiki_pages(spark, root)


def results_table(spark: SparkSession, root: str) -> DataFrame:
    """Result rows of the whole corpus, without writing anything."""
    return extract_results(spark, _pages(spark, root)).results


# ---------------------------------------------------------------- registered jobs


def extract_tables(spark: SparkSession, root: str) -> DataFrame:
    return html.extract_tables(_pages(spark, root))


def page_keys(spark: SparkSession, root: str) -> DataFrame:
    return html.page_keys(_pages(spark, root))


def latest_page_fetches(spark: SparkSession, root: str) -> DataFrame:
    return html.latest_page_fetches(_pages(spark, root))


def changed_refetches(spark: SparkSession, root: str) -> DataFrame:
    return html.changed_refetches(_pages(spark, root))


def season_calendar(spark: SparkSession, root: str) -> DataFrame:
    parsed = html.latest_job_tables(_pages(spark, root))
    return html.season_calendar(parsed)


def race_classification_tables(spark: SparkSession, root: str) -> DataFrame:
    parsed = html.latest_job_tables(_pages(spark, root))
    return html.race_classification_tables(parsed).drop("body")


def classification_rows(spark: SparkSession, root: str) -> DataFrame:
    parsed = html.latest_job_tables(_pages(spark, root))
    return html.classification_rows(html.race_classification_tables(parsed))


def header_variants_census(spark: SparkSession, root: str) -> DataFrame:
    parsed = html.latest_job_tables(_pages(spark, root))
    return html.header_variants_census(html.race_classification_tables(parsed))


def follow_report_links(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root)
    return html.follow_report_links(season_calendar(spark, root), pages)


def extraction_report(spark: SparkSession, root: str) -> DataFrame:
    return extraction_report_of(extract_results(spark, _pages(spark, root)))


def results_from_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Result rows keyed by championship, season and calendar round.

    Writes the rows partitioned by season, a JSON record feed and the
    extraction report under ``out``; returns the rows read back.
    """
    out = out or run_dir(spark, "results_from_pages")
    ex = extract_results(spark, _pages(spark, root))
    sinks.write_result_tables(ex.results, f"{out}/results")
    page_records_of(ex).write.mode("overwrite").json(f"{out}/page_records")
    sinks.write_parquet(extraction_report_of(ex), f"{out}/extraction_report")
    return read_results(spark, f"{out}/results")


def read_results(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.RESULT_ROWS).parquet(path).select(*schemas.names(schemas.RESULT_ROWS))


def write_result_tables(spark: SparkSession, root: str, out: str | None = None, rerun_season: int = 2019) -> DataFrame:
    """Write result rows partitioned by season, then rewrite one season from the same rows."""
    out = out or run_dir(spark, "write_result_tables")
    results = results_table(spark, root)
    sinks.write_result_tables(results, out)
    sinks.write_result_tables(results.filter(F.col("season") == rerun_season), out)
    return read_results(spark, out)


def page_records_of(ex: Extraction) -> DataFrame:
    """One record per race table: its rows as maps from the page's own header texts."""
    races = ex.results.select("season", "url").distinct()
    first_cells = F.transform(
        "body",
        lambda r: F.map_from_entries(
            F.filter(
                F.arrays_zip(F.col("header").alias("k"), F.transform(r, lambda c: c["text"]).alias("v")),
                lambda e, i: F.array_position(F.col("header"), e["k"]) == i + 1,
            )
        ),
    )
    recs = ex.chosen.select("url", first_cells.alias("table"))
    return races.join(recs, "url").select(
        "season",
        F.substring_index("url", "/", -1).alias("race"),
        "url",
        F.size("table").cast("int").alias("n_rows"),
        "table",
    )


def write_page_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "write_page_records")
    ex = extract_results(spark, _pages(spark, root))
    page_records_of(ex).drop("n_rows").write.mode("overwrite").json(out)
    back = spark.read.schema("season int, race string, url string, table array<map<string,string>>").json(out)
    return back.select("season", "race", "url", F.size("table").cast("int").alias("n_rows"), "table")


# ---------------------------------------------------------------- cleaning jobs


def clean_points(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_points(results_table(spark, root), RACE)


def clean_positions(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_positions(results_table(spark, root), RACE)


def classify_race_times(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.classify_race_times(results_table(spark, root), RACE)


def race_leader_times(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.race_leader_times(results_table(spark, root), RACE)


def clean_results(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_results(results_table(spark, root), RACE)


def resolve_gap_times(spark: SparkSession, root: str, truncate_gaps: bool = False) -> DataFrame:
    cleaned = cleaning.clean_results(results_table(spark, root), RACE, truncate_gaps=truncate_gaps)
    return cleaned.select(*RACE, "row_idx", "time_s")


def race_result_summary(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.race_result_summary(cleaning.clean_results(results_table(spark, root), RACE))


def retirement_reasons_by_season(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.retirement_reasons_by_season(cleaning.clean_results(results_table(spark, root), RACE))


def approx_frequent_status_texts(spark: SparkSession, root: str, min_share: float = 0.05) -> DataFrame:
    """Status reasons holding at least ``min_share`` of all non-finishing rows.

    Reason counts are a grouped count with map-side combining; the reason
    vocabulary is small, so the counts are exact and cheap at any scale.
    """
    cleaned = cleaning.clean_results(results_table(spark, root), RACE)
    status = cleaned.filter(F.col("time_kind") == "status").select(F.lower(collapse_ws("status")).alias("reason"))
    counts = status.groupBy("reason").agg(F.count("*").alias("n")).transform(checkpointed)
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.filter(F.col("n") >= F.lit(total * min_share)).select(
        "reason", F.col("n").cast("double").alias("n_est"), (F.col("n") / F.lit(float(total or 1))).alias("share_est")
    )


# ---------------------------------------------------------------- link graph


def report_link_reachability(spark: SparkSession, root: str, max_hops: int | None = None) -> DataFrame:
    """Shortest hop count from season pages to every reachable fetched page.

    A breadth-first search as iterated joins: each round joins the newest
    frontier with the edge table and removes pages already reached.  Each
    round's frontier is checkpointed, so lineage stays one round deep.
    """
    work_dir(spark)
    links = F.array_distinct(F.transform("links", lambda l: F.regexp_replace(l, "#.*$", "")))
    fetches = html.parsed_fetches(_pages(spark, root)).select(
        "url", "page_id", "fetched_at", F.exists("tables", html.is_calendar).alias("is_seed"), links.alias("links")
    )
    parsed = html.latest_per_url(fetches, ["is_seed", "links"]).transform(checkpointed)
    nodes = parsed.select("url", "is_seed")
    edges = (
        parsed.select(F.col("url").alias("src"), F.explode("links").alias("dst"))
        .join(nodes.select(F.col("url").alias("dst")), "dst")
        .distinct()
        .transform(checkpointed)
    )
    frontier = nodes.filter("is_seed").select("url", F.lit(0).alias("hops")).transform(checkpointed)
    seen = frontier
    hop = 0
    while not frontier.isEmpty() and (max_hops is None or hop < max_hops):
        hop += 1
        nxt = (
            frontier.join(edges, frontier["url"] == edges["src"])
            .select(F.col("dst").alias("url"))
            .distinct()
            .join(seen, "url", "left_anti")
            .withColumn("hops", F.lit(hop))
            .transform(checkpointed)
        )
        seen = seen.unionByName(nxt).transform(checkpointed)
        frontier = nxt
    r = seen
    n_in = (
        edges.join(r.select(F.col("url").alias("src")), "src", "left_semi")
        .join(r.select(F.col("url").alias("dst")), "dst", "left_semi")
        .filter(F.col("src") != F.col("dst"))
        .groupBy("dst")
        .agg(F.count_distinct("src").alias("n_in"))
    )
    return r.join(n_in, r["url"] == n_in["dst"], "left").select(
        "url", F.col("hops").cast("int").alias("hops"), F.coalesce("n_in", F.lit(0)).cast("bigint").alias("n_in")
    )
