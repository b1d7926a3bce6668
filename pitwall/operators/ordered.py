"""Running sums within groups of any size.

A window over a group puts the whole group in one task.  Here every group is
cut into blocks that follow each other, each block is summed on its own, and
the blocks before it are added from a short table with one total per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 10_000


def block_of(number: Column) -> Column:
    """The block of a whole number: blocks ascend with it and hold ``BLOCK`` numbers each."""
    return F.floor(number / BLOCK)


def running_sum(df: DataFrame, keys: list[str], order: str, value: str, out: str, block: Column | None = None) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` within ``keys`` by ascending ``order``.

    ``order`` must be unique within a group.  ``block`` must never fall as
    ``order`` rises; by default ``order`` is a number and gives its block.
    Keys must not be NULL.
    """
    upto = Window.unboundedPreceding
    df = df.withColumn("_block", block_of(F.col(order)) if block is None else block)
    inside = Window.partitionBy(*keys, "_block").orderBy(order).rowsBetween(upto, 0)
    totals = df.groupBy(*keys, "_block").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(upto, -1)
    before = totals.select(*keys, "_block", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    summed = df.withColumn("_inside", F.sum(value).over(inside)).join(before, [*keys, "_block"])
    return summed.withColumn(out, F.col("_before") + F.col("_inside")).drop("_block", "_inside", "_before")
