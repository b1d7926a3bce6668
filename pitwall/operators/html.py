"""Table extraction from a corpus of fetched wiki pages.

Input is a ``wiki_pages``-shaped DataFrame (``page_id, url, fetched_at,
status, html``).  Pages are parsed once, map-side, by ``parse_pages``; every
later step works on the parsed tables with built-in array functions, so raw
HTML is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import html_tables
from pitwall.functions.html_tables import parse_page
from pitwall.functions.text import url_season, url_series, url_slug

# The parser module uses only the standard library; shipping it by value lets
# Python workers run it without the package being installed on executors.
cloudpickle.register_pickle_by_value(html_tables)

CELL = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("href", T.StringType()),
    ]
)
TABLE = T.StructType(
    [
        T.StructField("table_idx", T.IntegerType()),
        T.StructField("classes", T.ArrayType(T.StringType())),
        T.StructField("th_texts", T.ArrayType(T.StringType())),
        T.StructField("rows", T.ArrayType(T.ArrayType(CELL))),
    ]
)
_PARSED_EXTRA = [
    T.StructField("tables", T.ArrayType(TABLE)),
    T.StructField("links", T.ArrayType(T.StringType())),
]

_ARROW_TABLES = pa.list_(
    pa.struct(
        [
            ("table_idx", pa.int32()),
            ("classes", pa.list_(pa.string())),
            ("th_texts", pa.list_(pa.string())),
            (
                "rows",
                pa.list_(
                    pa.list_(pa.struct([("tag", pa.string()), ("text", pa.string()), ("href", pa.string())]))
                ),
            ),
        ]
    )
)
# Parsed tables take many times the memory of their HTML: they are handed back after this many characters of it.
PORTION_CHARS = 1 << 20

DROPPED_HEADERS = ["Start"]
NAMED_FIELDS = {
    "pos_raw": "Pos.",
    "no_raw": "No.",
    "laps_raw": "Laps",
    "time_raw": "Time/Retired",
    "points_raw": "Points",
}


def ok_fetches(pages: DataFrame) -> DataFrame:
    """Successful fetches: status 200 with a document."""
    return pages.filter((F.col("status") == 200) & F.col("html").isNotNull())


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the scan yields fewer splits than cores.

    Parsing is CPU-bound Python, one task per split.  A large corpus arrives in
    many more splits than there are cores and is left as it is (no shuffle);
    a corpus stored as one or a few large row groups would otherwise be parsed
    by a few tasks while the rest of the cluster waits.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def page_parser(
    keep_cols: list[str], with_links: bool, portion: int = PORTION_CHARS
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Parses Arrow batches of pages, returning smaller ones that each end once ``portion`` characters are read."""
    names = [*keep_cols, "tables", *(["links"] if with_links else [])]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, size, tables, links = 0, 0, [], []
            for end, (url, html) in enumerate(zip(batch.column("url"), batch.column("html")), 1):
                doc = html.as_py()
                t, l = parse_page(doc, url.as_py())
                tables.append(t)
                links.append(l)
                size += len(doc or "")
                if size >= portion or end == batch.num_rows:
                    cols = [batch.column(c).slice(begin, end - begin) for c in keep_cols]
                    cols.append(pa.array(tables, type=_ARROW_TABLES))
                    if with_links:
                        cols.append(pa.array(links, type=pa.list_(pa.string())))
                    yield pa.RecordBatch.from_arrays(cols, names=names)
                    begin, size, tables, links = end, 0, [], []

    return parse_batches


def parse_pages(pages: DataFrame, keep_cols: list[str] | None = None, with_links: bool = True) -> DataFrame:
    """Parse each page once: ``keep_cols`` plus ``tables`` and (optionally) ``links``.

    Runs the standard-library parser per Arrow batch inside ``mapInArrow``;
    only ``url`` and ``html`` cross into Python besides the kept columns.
    Jobs that never look at links leave them out of the returned batches.
    """
    keep_cols = keep_cols or ["page_id", "url", "fetched_at"]
    src = spread_for_parsing(pages.select(*keep_cols, *(["html"] if "html" not in keep_cols else [])))
    extra = _PARSED_EXTRA if with_links else _PARSED_EXTRA[:1]
    out_schema = T.StructType([src.schema[c] for c in keep_cols] + extra)
    return src.mapInArrow(page_parser(keep_cols, with_links), out_schema)


def latest_per_url(df: DataFrame, value_cols: list[str]) -> DataFrame:
    """One row per url: the most recent fetch (greatest fetched_at, then page_id).

    ``max_by`` is combined map-side, so a url fetched very often costs one
    row per partition in the shuffle.
    """
    order = F.struct("fetched_at", "page_id")
    packed = F.struct(*value_cols)
    return (
        df.groupBy("url")
        .agg(F.max_by(packed, order).alias("_w"))
        .select("url", *[F.col(f"_w.{c}").alias(c) for c in value_cols])
    )


def is_calendar(t: Column) -> Column:
    return (
        F.array_contains(t["classes"], "wikitable")
        & F.array_contains(t["classes"], "sortable")
        & F.array_contains(t["th_texts"], "Report")
    )


def is_result_candidate(t: Column) -> Column:
    return (
        F.array_contains(t["classes"], "wikitable")
        & F.array_contains(t["th_texts"], "Laps")
        & (F.array_contains(t["th_texts"], "Points") | F.array_contains(t["th_texts"], "Pts."))
    )


def header_of(t: Column) -> Column:
    """Cell texts of the first row's th cells."""
    first = F.try_element_at(t["rows"], F.lit(1))
    return F.coalesce(
        F.transform(F.filter(first, lambda c: c["tag"] == "th"), lambda c: c["text"]),
        F.array().cast("array<string>"),
    )


def kept_rows(t: Column) -> Column:
    """Body rows: all but the first and last, non-empty and as wide as the header."""
    n = F.size(t["rows"])
    width = F.size(header_of(t))
    return F.filter(
        t["rows"], lambda r, i: (i > 0) & (i < n - 1) & (F.size(r) > 0) & (F.size(r) == width)
    )


def parsed_fetches(pages: DataFrame, with_links: bool = True) -> DataFrame:
    """Every successful fetch parsed, with the page flag ``has_wikitable``."""
    return parse_pages(ok_fetches(pages), with_links=with_links).withColumn(
        "has_wikitable", F.exists("tables", lambda t: F.array_contains(t["classes"], "wikitable"))
    )


def parsed_latest_pages(pages: DataFrame) -> DataFrame:
    """Parse the most recent successful fetch of every url.

    Returns ``url, page_id, fetched_at, tables, links`` plus page flags
    ``has_wikitable``.  Parsing happens before the per-url pick so that no
    HTML is shuffled; only the parsed output is.
    """
    return latest_per_url(parsed_fetches(pages), ["page_id", "fetched_at", "tables", "links", "has_wikitable"])


def latest_job_tables(pages: DataFrame) -> DataFrame:
    """Calendar and result-candidate tables of the latest successful fetch of every url.

    Each fetch is narrowed to those tables map-side, before the per-url pick,
    so only they (never the page's other tables or its links) are shuffled.
    Returns ``url, page_id, fetched_at, has_wikitable, tables``.
    """
    return latest_jobs(job_fetches(pages))


def job_fetches(pages: DataFrame) -> DataFrame:
    """``latest_job_tables`` before the per-url pick: one row per successful fetch."""
    return narrow_to_jobs(parsed_fetches(pages, with_links=False))


def latest_jobs(fetches: DataFrame) -> DataFrame:
    return latest_per_url(fetches, ["page_id", "fetched_at", "has_wikitable", "tables"])


def narrow_to_jobs(parsed: DataFrame) -> DataFrame:
    """Keep only calendar and result-candidate tables, plus per-page flags."""
    return parsed.select(
        "url",
        "page_id",
        "fetched_at",
        "has_wikitable",
        F.filter("tables", lambda t: is_calendar(t) | is_result_candidate(t)).alias("tables"),
    )


def explode_tables(parsed: DataFrame) -> DataFrame:
    """One row per table: ``url, table_idx, classes, th_texts, header, rows`` (cell structs)."""
    t = F.col("t")
    return parsed.select("url", F.explode("tables").alias("t")).select(
        "url",
        t["table_idx"].alias("table_idx"),
        t["classes"].alias("classes"),
        t["th_texts"].alias("th_texts"),
        header_of(t).alias("header"),
        t["rows"].alias("rows"),
    )


def extract_tables(pages: DataFrame) -> DataFrame:
    """Every table of every url's latest successful fetch, cells as texts."""
    tables = explode_tables(parsed_latest_pages(pages))
    return tables.select(
        "url",
        "table_idx",
        "classes",
        "th_texts",
        "header",
        F.transform("rows", lambda r: F.transform(r, lambda c: c["text"])).alias("rows"),
    )


def season_calendar(parsed: DataFrame) -> DataFrame:
    """Calendar rounds of season pages with the resolved race report link.

    Rows of a calendar except its first and last are rounds 1..n, with or
    without a link; the link is the first href in the row's last td.  When a
    page has several calendars the later table wins a repeated round.
    """
    tables = explode_tables(parsed).filter(is_calendar(F.struct("classes", "th_texts")))
    rounds = tables.select(
        "url", "table_idx", F.size("rows").alias("n"), F.posexplode("rows").alias("pos", "row")
    ).filter((F.col("pos") >= 1) & (F.col("pos") < F.col("n") - 1))
    last_td = F.try_element_at(F.filter("row", lambda c: c["tag"] == "td"), F.lit(-1))
    rounds = rounds.select(
        url_series("url").alias("series"),
        url_season("url").alias("season"),
        F.col("pos").cast("int").alias("round"),
        F.col("url").alias("season_url"),
        last_td["href"].alias("report_url"),
        "table_idx",
    )
    w = F.struct("table_idx", "season_url")
    return (
        rounds.groupBy("series", "season", "round")
        .agg(F.max_by(F.struct("season_url", "report_url"), w).alias("_w"))
        .select("series", "season", "round", "_w.season_url", "_w.report_url")
    )


def race_classification_tables(parsed: DataFrame) -> DataFrame:
    """Per url, the last result-candidate table that has at least one kept row.

    Returns ``url, table_idx, header, n_rows`` and the kept rows as ``body``.
    """
    t = F.col("t")
    cands = (
        parsed.select("url", F.explode("tables").alias("t"))
        .filter(is_result_candidate(t))
        .select("url", t["table_idx"].alias("table_idx"), header_of(t).alias("header"), kept_rows(t).alias("body"))
        .filter(F.size("body") > 0)
    )
    return (
        cands.groupBy("url")
        .agg(F.max_by(F.struct("table_idx", "header", "body"), "table_idx").alias("_w"))
        .select(
            "url",
            "_w.table_idx",
            "_w.header",
            F.size("_w.body").cast("int").alias("n_rows"),
            "_w.body",
        )
    )


def harmonized_header(header: Column) -> Column:
    """Header with 'Laps 1' as Laps, 'Pts.' as Points and Start removed."""
    renamed = F.transform(
        header,
        lambda h: F.when(h == "Laps 1", "Laps").when(h == "Pts.", "Points").otherwise(h),
    )
    return F.filter(renamed, lambda h: ~h.isin(*DROPPED_HEADERS))


def name_cells(names: Column, cells: Column) -> list[Column]:
    """Raw result fields named by a header; the first of a repeated name wins.

    ``names`` is the header after aliasing (not yet dropping Start); ``cells``
    the row's texts.  Other headers go to the ``extra`` map.
    """
    out = []
    for field, name in NAMED_FIELDS.items():
        out.append(F.get(cells, F.array_position(names, name).cast("int") - 1).alias(field))
    skip = list(NAMED_FIELDS.values()) + DROPPED_HEADERS
    pairs = F.arrays_zip(names.alias("k"), cells.alias("v"))
    firsts = F.filter(
        pairs,
        lambda e, i: (~e["k"].isin(*skip)) & (F.array_position(names, e["k"]) == i + 1),
    )
    out.append(
        F.map_from_entries(F.transform(firsts, lambda e: F.struct(e["k"].alias("key"), e["v"].alias("value")))).alias(
            "extra"
        )
    )
    return out


def aliased_header(header: Column) -> Column:
    return F.transform(
        header,
        lambda h: F.when(h == "Laps 1", "Laps").when(h == "Pts.", "Points").otherwise(h),
    )


def classification_rows(chosen: DataFrame) -> DataFrame:
    """Kept rows of each chosen classification table, row_idx 1.., named by header."""
    rows = chosen.select("url", "header", F.posexplode("body").alias("pos", "row"))
    texts = F.transform("row", lambda c: c["text"])
    return rows.select(
        "url",
        (F.col("pos") + 1).cast("int").alias("row_idx"),
        *name_cells(aliased_header(F.col("header")), texts),
    )


def page_keys(pages: DataFrame) -> DataFrame:
    """Season and slug of every distinct url, with its number of fetches."""
    return pages.groupBy("url").agg(F.count("*").alias("n_fetches")).select(
        "url", url_season("url").alias("season"), url_slug("url").alias("slug"), "n_fetches"
    )


def latest_page_fetches(pages: DataFrame) -> DataFrame:
    """Per url: fetch counts, failures, the fetch to use and the last status."""
    ok = F.coalesce((F.col("status") == 200) & F.col("html").isNotNull(), F.lit(False))
    order = F.struct("fetched_at", "page_id")
    return (
        pages.select("url", "page_id", "fetched_at", "status", ok.alias("ok"))
        .groupBy("url")
        .agg(
            F.count("*").alias("n_fetches"),
            F.count_if(~F.col("ok")).alias("n_failed"),
            F.max_by(F.when(F.col("ok"), order), F.when(F.col("ok"), order)).alias("_use"),
            F.max_by("status", order).alias("last_status"),
        )
        .select(
            "url",
            "n_fetches",
            "n_failed",
            F.col("_use.page_id").alias("use_page_id"),
            F.col("_use.fetched_at").alias("use_fetched_at"),
            "last_status",
        )
    )


def changed_refetches(pages: DataFrame) -> DataFrame:
    """Urls fetched successfully more than once whose html changed.

    Versions are told apart by the SHA-256 digest of the html, computed
    map-side, so page bodies are never shuffled.
    """
    return (
        ok_fetches(pages)
        .select("url", "fetched_at", F.sha2("html", 256).alias("digest"), F.length("html").alias("len"))
        .groupBy("url")
        .agg(
            F.count("*").alias("n_ok"),
            F.count_distinct("digest", "len").alias("n_versions"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .filter((F.col("n_ok") >= 2) & (F.col("n_versions") >= 2))
    )


def follow_report_links(calendar: DataFrame, pages: DataFrame) -> DataFrame:
    """Calendar rounds whose link is a fetched page, with that page's latest fetch."""
    latest = latest_per_url(ok_fetches(pages).select("url", "page_id", "fetched_at"), ["page_id", "fetched_at"])
    return calendar.join(latest, calendar["report_url"] == latest["url"], "inner").select(
        "series", "season", "round", latest["url"], "page_id", "fetched_at"
    )


def header_variants_census(chosen: DataFrame) -> DataFrame:
    """Count chosen classification tables per season and exact header."""
    return (
        chosen.select("url", "header", url_season("url").alias("season"))
        .groupBy("season", "header")
        .agg(F.count_distinct("url").alias("n_tables"))
        .select("season", "header", harmonized_header(F.col("header")).alias("harmonized"), "n_tables")
    )
