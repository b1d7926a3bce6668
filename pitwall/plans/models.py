"""Statistical models over the merged race dataset and the pit-stop data.

Model fitting runs as Spark aggregations: a regression is one pass of
sufficient statistics, a rating fit is a loop of joins and windows over race
rows, and a classifier uses Spark ML.  Only fixed-size results (sums,
coefficients, a convergence number) reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import pitstops as ps
from pitwall.operators.ordered import block_of, running_sum
from pitwall.operators.payloads import flatten_pit_stops
from pitwall.functions.timing import stop_duration_s
from pitwall.plans.racing import merged_table
from pitwall.sources import tables
from pitwall.sources.sizing import is_small, run_dir, work_dir

RACE = ["series", "season", "round"]
DIGITS = "^[0-9]+$"


def finish_position_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least squares of finishing position on stop count and median stop time.

    The normal equations need only the sums of the design's cross products,
    gathered in one aggregation; the 3 x 3 solve happens on the driver.
    Coefficients are NULL when the design is rank deficient.
    """
    m = merged_table(spark, root).filter(F.col("position").rlike(DIGITS) & F.col("median_pit_s").isNotNull())
    y = F.col("position").cast("double")
    x1 = F.col("n_pitstops").cast("double")
    x2 = F.col("median_pit_s")
    row = m.select(y.alias("y"), x1.alias("a"), x2.alias("b")).agg(
        F.count("*").alias("n"),
        F.sum("a").alias("sa"),
        F.sum("b").alias("sb"),
        F.sum("y").alias("sy"),
        F.sum(F.col("a") * F.col("a")).alias("saa"),
        F.sum(F.col("b") * F.col("b")).alias("sbb"),
        F.sum(F.col("a") * F.col("b")).alias("sab"),
        F.sum(F.col("a") * F.col("y")).alias("say"),
        F.sum(F.col("b") * F.col("y")).alias("sby"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    ).first()
    n = int(row["n"])
    fit = _ols(row) if n >= 3 else None
    schema = "n_rows bigint, intercept double, b_stops double, b_median double, r2 double"
    if fit is None:
        return spark.createDataFrame([(n, None, None, None, None)], schema)
    return spark.createDataFrame([(n, *fit)], schema)


def _ols(s) -> tuple[float, float, float, float | None] | None:
    n = float(s["n"])
    mean = np.array([s["sa"], s["sb"]]) / n
    my = s["sy"] / n
    cov = np.array(
        [[s["saa"] - n * mean[0] ** 2, s["sab"] - n * mean[0] * mean[1]],
         [s["sab"] - n * mean[0] * mean[1], s["sbb"] - n * mean[1] ** 2]]
    )
    cxy = np.array([s["say"] - n * mean[0] * my, s["sby"] - n * mean[1] * my])
    scale = max(cov[0, 0], 0.0) * max(cov[1, 1], 0.0)
    det = np.linalg.det(cov)
    if cov[0, 0] <= 0 or cov[1, 1] <= 0 or det <= 1e-12 * scale:
        return None
    beta = np.linalg.solve(cov, cxy)
    intercept = my - beta @ mean
    sst = s["syy"] - n * my * my
    ssr = sst - beta @ cxy
    r2 = None if sst <= 0 else float(1.0 - ssr / sst)
    return float(intercept), float(beta[0]), float(beta[1]), r2


def driver_strength_ratings(
    spark: SparkSession, root: str, tol: float = 1e-6, max_iter: int | None = None
) -> DataFrame:
    """Driver strengths from finishing orders, fitted by MM iterations.

    Each classified race is a ranking; the Plackett-Luce model (the ranking
    form of Bradley-Terry pairwise comparison) is fitted with Hunter's MM
    update.  The update needs, per race, suffix sums of strengths over the
    finishing order and their running reciprocals, which are running sums
    over the race: no pairs of drivers are ever formed.  Each driver also
    gets one virtual win and one loss against a reference of strength 1, so
    that every strength stays finite.  ``rating`` is the natural log of the
    strength, centred on the mean driver.

    Running sums go block by block (``operators.ordered``), so a race holding a
    large share of all rows is summed by many tasks.  The fit runs until the
    ratings settle within ``tol``, unless the caller sets ``max_iter``.

    The race rankings and each round's strengths are written as tables in
    the shared work folder and read back, so every round starts from stored
    data: lineage stays one round deep and a lost executor costs at most
    the current round.
    """
    work_dir(spark)
    m = merged_table(spark, root).filter(F.col("position").rlike(DIGITS))
    races = (
        m.select(*RACE, "driver_id", F.col("position").cast("int").alias("pos"))
        .groupBy(*RACE, "driver_id")
        .agg(F.min("pos").alias("pos"))
    )
    sizes = races.groupBy(*RACE).agg(F.count("*").alias("m"))
    ranked = running_sum(
        races.withColumn("_o", F.struct("pos", "driver_id")).withColumn("_one", F.lit(1)),
        RACE, "_o", "_one", "k", block_of(F.col("pos")),
    ).drop("_o", "_one")
    races = ranked.join(sizes, RACE)
    rounds_dir = run_dir(spark, "driver_strength_ratings")
    races.filter(F.col("m") >= 2).select(*RACE, "driver_id", "pos", "k", "m").write.parquet(f"{rounds_dir}/races")
    races = spark.read.parquet(f"{rounds_dir}/races")
    races.groupBy("driver_id").agg(
        (F.count_if(F.col("k") < F.col("m")) + 1.0).alias("w"), F.count("*").alias("n_races")
    ).write.parquet(f"{rounds_dir}/wins")
    wins = spark.read.parquet(f"{rounds_dir}/wins")
    # The driver set is the same in every round, so its size is checked once.
    small = is_small(wins)
    gamma = wins.select("driver_id", F.lit(1.0).alias("g"))
    it = 0
    while max_iter is None or it < max_iter:
        it += 1
        r = races.join(F.broadcast(gamma) if small else gamma, "driver_id")
        # Suffix sums of strength over the finishing order, then running sums of their reciprocals.
        r = running_sum(r.withColumn("_kr", -F.col("k")), RACE, "_kr", "g", "s")
        r = r.withColumn("inv", F.when(F.col("k") < F.col("m"), 1.0 / F.col("s")).otherwise(0.0))
        r = running_sum(r, RACE, "k", "inv", "c")
        denom = r.groupBy("driver_id").agg(F.sum("c").alias("d"))
        new = (
            wins.join(denom, "driver_id")
            .join(gamma.withColumnRenamed("g", "g_old"), "driver_id")
            .select("driver_id", (F.col("w") / (F.col("d") + 2.0 / (F.col("g_old") + 1.0))).alias("g"), "g_old")
        )
        new.write.parquet(f"{rounds_dir}/{it}")
        new = spark.read.parquet(f"{rounds_dir}/{it}")
        # One pass: the centring constant c = mean log g, and the range of
        # x = log g - log g_old, since max |x - c| = max(max x - c, c - min x).
        x = F.log("g") - F.log("g_old")
        st = new.agg(F.avg(F.log("g")).alias("c"), F.max(x).alias("hi"), F.min(x).alias("lo")).first()
        if st["c"] is None:
            break
        gamma = new.select("driver_id", (F.col("g") / F.exp(F.lit(st["c"]))).alias("g"))
        if max(st["hi"] - st["c"], st["c"] - st["lo"]) < tol:
            break
    return wins.join(gamma, "driver_id").select(
        "driver_id",
        "n_races",
        (F.col("w") - 1.0).cast("bigint").alias("n_beaten_others"),
        F.log("g").alias("rating"),
        F.lit(it).alias("iterations"),
    )


def points_finish_classifier(spark: SparkSession, root: str, test_share: float = 0.25) -> DataFrame:
    """Logistic regression of scoring points on stop count, median stop time and laps.

    Races are split into training and held-out sets by a hash of the race
    key, so all rows of a race land on the same side; the result reports
    held-out accuracy and area under the ROC curve with the coefficients.
    """
    m = merged_table(spark, root).filter(
        F.col("median_pit_s").isNotNull() & F.col("laps").isNotNull() & F.col("points").isNotNull()
    )
    data = m.select(
        F.col("n_pitstops").cast("double").alias("n_pitstops"),
        F.col("median_pit_s"),
        F.col("laps").cast("double").alias("laps"),
        (F.col("points") > 0).cast("double").alias("label"),
        ((F.abs(F.xxhash64(*RACE)) % 1000) < int(test_share * 1000)).alias("held_out"),
    )
    assembled = VectorAssembler(inputCols=["n_pitstops", "median_pit_s", "laps"], outputCol="features").transform(data)
    train = assembled.filter(~F.col("held_out"))
    test = assembled.filter(F.col("held_out"))
    n_train, n_test = train.count(), test.count()
    schema = (
        "n_train bigint, n_test bigint, test_accuracy double, test_auc double, "
        "intercept double, w_stops double, w_median double, w_laps double"
    )
    if n_train == 0 or train.select("label").distinct().count() < 2:
        return spark.createDataFrame([(n_train, n_test, None, None, None, None, None, None)], schema)
    model = LogisticRegression(maxIter=100, regParam=0.01, standardization=True).fit(train)
    acc = auc = None
    if n_test > 0:
        pred = model.transform(test)
        acc = pred.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        if pred.select("label").distinct().count() == 2:
            auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(pred)
    w = model.coefficients.toArray().tolist()
    return spark.createDataFrame(
        [(n_train, n_test, acc, auc, float(model.intercept), w[0], w[1], w[2])], schema
    )


def pit_duration_anomalies(spark: SparkSession, root: str, threshold: float = 3.5) -> DataFrame:
    """Stops whose duration is far from normal for their championship, season and driver.

    Normal is learned from every stop of both sources (API pages and the
    live feed, one row per message): per group the exact median and the
    median absolute deviation (MAD).  A stop is flagged when its modified z
    score, 0.6745 * |x - median| / MAD, exceeds ``threshold``; when the MAD is
    zero the mean absolute deviation (times 1.2533) takes its place.
    """
    keys = ["series", "season", "driver_id"]
    api = flatten_pit_stops(tables.api_payloads(spark, root)).select(
        *RACE, "driver_id", "lap", "duration_s", F.lit("api").alias("source")
    )
    feed = ps.first_deliveries(tables.pit_events(spark, root)).select(
        *RACE, "driver_id", "lap", stop_duration_s("duration").alias("duration_s"), F.lit("feed").alias("source")
    )
    stops = api.unionByName(feed).filter(F.col("driver_id").isNotNull() & F.col("duration_s").isNotNull())
    med = stops.groupBy(*keys).agg(F.median("duration_s").alias("median_s"), F.count("*").alias("n_group"))
    dev = stops.join(med, keys).withColumn("absdev", F.abs(F.col("duration_s") - F.col("median_s")))
    spread = dev.groupBy(*keys).agg(F.median("absdev").alias("mad_s"), F.avg("absdev").alias("meanad_s"))
    scored = dev.join(spread, keys).withColumn(
        "score",
        F.when(F.col("mad_s") > 0, 0.6745 * F.col("absdev") / F.col("mad_s")).when(
            F.col("meanad_s") > 0, F.col("absdev") / (1.2533 * F.col("meanad_s"))
        ),
    )
    return scored.filter(F.col("score") > threshold).select(
        *RACE, "driver_id", "source", "lap", "duration_s", "median_s", "mad_s", "n_group", "score"
    )
