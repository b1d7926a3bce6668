"""Mixing sources to target weights by Poisson replication.

A source that should fill the share ``w`` of a mix of ``t`` characters but has
``c`` of them is repeated ``w * t / c`` times on average.  Each document draws
its own count from the Poisson distribution with that mean, by inverting the
distribution at a number hashed from the document's id, so a rerun or a lost
task gives the same copies.  All copies are then shuffled over the whole mix.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.tables import read_table, stored, whole_text

TEMPERATURE = 0.7
SEED = 20


def poisson_steps(mean: float) -> tuple[int, list[float]]:
    """The least likely count worth drawing, and P(count <= k) from there on.

    Counts further than nine standard deviations (and 40) from the mean are
    left out: a 53-bit random number cannot reach them.
    """
    reach = 9 * math.sqrt(mean) + 40
    first = max(0, math.floor(mean - reach))
    total, steps = 0.0, []
    for k in range(first, math.ceil(mean + reach) + 1):
        total += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else float(k == 0)
        steps.append(total)
        if total >= 1 - 2**-53:
            break
    return first, steps


STEPS = T.StructType([T.StructField("first", T.LongType()), T.StructField("steps", T.ArrayType(T.DoubleType()))])


@F.pandas_udf(STEPS)
def _steps(mean: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([poisson_steps(m) for m in mean], columns=["first", "steps"])


def source_rates(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    growth: float = 1.0,
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Per source its characters, target share and mean number of copies.

    ``weights`` names the target shares (any scale; a source it lacks gets
    none).  Without it, shares follow size to the power ``TEMPERATURE``, which
    lifts small sources.  The mix has ``growth`` times the characters of the
    input.  A source without any text has rate 1.
    """
    sizes = docs.groupBy(F.col(source).alias("in_source")).agg(F.sum(F.length(whole_text(text))).alias("n_chars"))
    if weights is None:
        weight = F.pow("n_chars", F.lit(TEMPERATURE))
    else:
        given = F.create_map(*(F.lit(x) for kv in weights.items() for x in (kv[0], float(kv[1]))))
        weight = F.coalesce(F.get(F.map_values(F.map_filter(given, lambda k, _: k == F.col("in_source"))), F.lit(0)), F.lit(0.0))
    sizes = stored(sizes.withColumn("weight", weight), "source-sizes")
    total = sizes.agg(F.sum("n_chars").alias("all_chars"), F.sum("weight").alias("all_weight"))
    share = F.try_divide("weight", "all_weight")
    rated = sizes.crossJoin(F.broadcast(total)).select(  # the right side is one row
        "in_source", "n_chars", share.alias("share"),
        F.coalesce(F.try_divide(share * F.col("all_chars") * growth, "n_chars"), F.lit(1.0)).alias("rate"),
    )
    return stored(rated, "source-rates")


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    growth: float = 1.0,
    seed: int = SEED,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Every document as ``row`` as often as it was drawn, in random order, with ``copy`` from 1.

    Rows that repeat an id draw the same count.  Documents without an id draw by
    their text.  A null source is a source of its own.
    """
    rates = source_rates(docs, weights, growth, text, source)
    rates = stored(rates.withColumn("p", _steps("rate")).select("in_source", "p.first", "p.steps"), "source-steps")
    key = F.xxhash64(F.lit(seed), doc_id, F.when(F.col(doc_id).isNull(), F.col(text)))
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), key.alias("key"))
    drawn = F.shiftrightunsigned("key", 11) * F.lit(2.0**-53)
    rows = rows.withColumn("at", drawn).join(rates, F.col("source").eqNullSafe(F.col("in_source")))
    count = F.col("first") + F.size(F.filter("steps", lambda p: p <= F.col("at")))
    copies = rows.select("row", "key", count.alias("n")).where("n > 0")
    copies = copies.select("row", "key", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("copy"))
    copies = copies.withColumn("place", F.xxhash64("key", "copy", F.lit(seed)))
    return copies.repartition("place").sortWithinPartitions("place").select("row", "copy")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` mixed to tempered source weights; a column ``copy`` of theirs gives way to the copy's number."""
    return mix_sources(read_table(spark, root, "documents").drop("copy")).select("row.*", "copy")
