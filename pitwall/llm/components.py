"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.skew import join_by_group
from pitwall.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a long, b long) to one row per linked node: node, component (its smallest node).

    Each pass points every node at the smallest node next to it, first for its
    larger neighbours and then for its smaller ones, until every component is a
    star around its smallest node.  The number of passes grows with the
    logarithm of the longest chain.  Minima are combined before they are
    shuffled, and links of a node with very many are not brought together.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(links.where("a <> b").select(larger, smaller).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        near = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"), F.count_if(F.col("b") > F.col("a")).alias("n_rows"))
        up = join_by_group(both.where("b > a"), stored(near.where("n_rows > 0"), "least-neighbours"), "a")
        edges = stored(up.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct(), "links")
        # Links now run from larger to smaller nodes, so a node has no more of them than passes made.
        roots = edges.groupBy("a").agg(F.min("b").alias("least"))
        down = edges.join(roots, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = stored(down.where("a <> b").distinct(), "links")
        before, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
