"""Running sums over groups of one and of many blocks, against plain arithmetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pitwall.operators import ordered
from pitwall.operators.ordered import running_sum


def test_running_sum_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ordered, "BLOCK", 7)
    rng = random.Random(2)
    # One group holds most rows; the others are small; values include zeros.
    rows = [("hot", k, float(rng.randint(0, 9))) for k in range(-50, 3000)]
    for g in ("a", "b", "c"):
        rows += [(g, k, float(rng.randint(0, 9))) for k in range(rng.randint(1, 20))]
    df = spark.createDataFrame(rows, "g string, k int, v double").repartition(5)
    got = {(r["g"], r["k"]): r["s"] for r in running_sum(df, ["g"], "k", "v", "s").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        total = 0.0
        for _, k, v in sorted(r for r in rows if r[0] == g):
            total += v
            want[(g, k)] = total
    assert got == want


def test_large_group_with_an_extra_column(spark):
    df = spark.range(1, 400_001).select(
        F.lit("g").alias("g"), F.col("id").alias("k"), F.lit(1).alias("v"), F.repeat(F.lit("x"), 40).alias("note")
    )
    assert running_sum(df.repartition(9), ["g"], "k", "v", "s").where("s <> k").count() == 0
