"""Requests that are still to be made for the dataset to become complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.text import whole_number
from pitwall.operators.payloads import DEFAULT_SEASONS, season_rounds, with_doc

REQUEST = ["endpoint", "series", "season", "round", "page_offset"]


def missing_pages(calendar: DataFrame, pages: DataFrame) -> DataFrame:
    """Urls that the calendar links to, or that were tried, without a successful fetch: url, attempts."""
    ok = F.coalesce((F.col("status") == 200) & F.col("html").isNotNull(), F.lit(False))
    tried = pages.groupBy("url").agg(F.count_distinct("page_id").alias("attempts"), F.bool_or(ok).alias("fetched"))
    linked = calendar.select(F.col("report_url").alias("url")).where("url is not null").distinct()
    return linked.join(tried, "url", "full_outer").where(~F.coalesce("fetched", F.lit(False))).select("url", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"))


def api_requests(payloads: DataFrame) -> DataFrame:
    """Every request made so far, by the columns that it fills: attempts, usable, and its latest usable answer's limit and total."""
    rows = None
    for endpoint, unused in (("drivers", ["season", "round"]), ("last_round", ["round"]), ("pitstops", [])):
        one = with_doc(payloads, endpoint).withColumns({c: F.lit(None).cast("int") for c in unused})
        rows = one if rows is None else rows.unionByName(one)
    number = lambda field: whole_number(F.try_variant_get("doc", f"$.MRData.{field}", "string")).alias(field)
    rows = rows.select(*REQUEST, "payload_id", "fetched_at", "usable", number("limit"), number("total"))
    answer = F.when(F.col("usable"), F.struct("fetched_at", "payload_id"))
    return rows.groupBy(*REQUEST).agg(
        F.count_distinct("payload_id").alias("attempts"),
        F.bool_or("usable").alias("usable"),
        F.max_by(F.struct("limit", "total"), answer).alias("answer"),
    )


def expected_requests(calendar: DataFrame, payloads: DataFrame, requests: DataFrame, seasons=DEFAULT_SEASONS) -> DataFrame:
    """Requests that a complete dataset has made: listings, last rounds, and every page of stops.

    Further pages follow from the limit and total of each page that is there.
    """
    nothing = F.lit(None).cast("int")
    known = payloads.select("series", "season").unionByName(calendar.select("series", "season")).where("series is not null").distinct()
    listings = known.select(F.lit("drivers").alias("endpoint"), "series", nothing.alias("season"), nothing.alias("round")).distinct()
    last = known.where(F.col("season").isin(list(seasons))).select(F.lit("last_round").alias("endpoint"), "series", "season", nothing.alias("round"))
    stops = season_rounds(payloads, seasons).select(F.lit("pitstops").alias("endpoint"), "series", "season", "round")
    paged = listings.unionByName(stops)
    after = F.col("page_offset").cast("long") + F.col("answer.limit")
    more = requests.where((F.col("answer.limit") > 0) & (after < F.col("answer.total")))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in REQUEST[:4]]
    following = more.join(paged.select(*[F.col(c).alias(f"of_{c}") for c in REQUEST[:4]]), same, "left_semi")
    following = following.select(*REQUEST[:4], after.cast("int").alias("page_offset"))
    return paged.unionByName(last).withColumn("page_offset", F.lit(0)).unionByName(following).distinct()


def fetch_worklist(calendar: DataFrame, pages: DataFrame, payloads: DataFrame, seasons=DEFAULT_SEASONS) -> DataFrame:
    """One row per wiki page and API request without a usable answer, with the attempts made so far.

    Only keys, counts and two numbers of each answer are shuffled, never a body.
    """
    requests = api_requests(payloads)
    expected = expected_requests(calendar, payloads, requests, seasons)
    made = requests.select(*[F.col(c).alias(f"made_{c}") for c in REQUEST], "attempts", "usable")
    same = [F.col(c).eqNullSafe(F.col(f"made_{c}")) for c in REQUEST]
    api = expected.join(made, same, "left").where(~F.coalesce("usable", F.lit(False)))
    api = api.select(F.lit("api").alias("kind"), F.lit(None).cast("string").alias("url"), *REQUEST, F.coalesce("attempts", F.lit(0)).alias("attempts"))
    none = {"endpoint": "string", "series": "string", "season": "int", "round": "int", "page_offset": "int"}
    wiki = missing_pages(calendar, pages).select(F.lit("page").alias("kind"), "url", *[F.lit(None).cast(t).alias(c) for c, t in none.items()], "attempts")
    return wiki.unionByName(api)
