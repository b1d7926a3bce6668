"""Learnt scorers: held-out accuracy on made-up documents with known labels."""

import random

import numpy as np
from pyspark.sql import functions as F

from pitwall.llm.linear import Rates
from pitwall.llm.toxicity import held_out, toxicity, train_toxicity, try_rates
from pitwall.llm.weak_quality import CLEAN, JUNK, SILENT, classify_quality, posteriors


def prose(rng, n):
    return " ".join("".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(900):
        words = prose(rng, rng.randint(20, 200)).split()
        if i % 5 == 1:
            for bad in rng.sample(["blarg", "frumpo", "zounk", "grotzy"], 2):  # made-up insults
                words[rng.randrange(len(words))] = bad
        rows.append((i, " ".join(words), 0.0))
        labels.append((i, int(i % 5 == 1)))
    docs = spark.createDataFrame(rows + [(None, None, 0.0), (5000, "", 0.0)], "doc_id long, text string, score double")
    scored = toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    held = [r for r in scored if r.held_out and r.doc_id < 900]
    assert len(scored) == 902 and 120 < len(held) < 240
    assert np.mean([r.predicted == (r.doc_id % 5 == 1) for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in scored)
    assert toxicity(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int")).count() == 0


def test_reliability_of_checks():
    rng = np.random.default_rng(2)
    clean = rng.random(20000) < 0.8
    votes = np.where(rng.random((20000, 4)) < [0.02, 0.03, 0.02, 0.1], ~clean[:, None], clean[:, None]).astype(int)
    votes[rng.random(votes.shape) < 0.1] = SILENT
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    found, given = posteriors(patterns, counts.astype(float))
    assert ((found[place.ravel()] > 0.5) == clean).mean() > 0.97
    assert given[3][JUNK][0] > 3 * given[0][JUNK][0] and given[0][CLEAN][0] > 0.8


def test_quality_without_labels(spark):
    rng = random.Random(3)
    rows = []
    for i in range(800):
        text = prose(rng, 80) + "."
        if i % 8 == 1:
            text = text.upper().replace(" ", "!! ")
        elif i % 8 == 2:
            text = text.replace(" ", "$$$ ")
        rows.append((i, text, "en", "a", 0))
    docs = spark.createDataFrame(rows + [(None, None, None, None, 0)], "doc_id long, text string, lang string, source string, kept int")
    scored = classify_quality(docs).collect()
    assert len(scored) == 801
    assert np.mean([r.kept == (r.doc_id % 8 not in (1, 2)) for r in scored if r.doc_id is not None]) > 0.97
    assert classify_quality(docs.limit(0)).count() == 0


def test_repeated_rows_teach_once(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 20) + (" awful" if i % 2 else "")) for i in range(60)]
    marks = [(i, i % 2) for i in range(60)]
    learn = lambda n: train_toxicity(
        spark.createDataFrame(rows + rows[:3] * n, "doc_id long, text string"), spark.createDataFrame(marks + marks[:3] * n, "doc_id long, toxic int")
    )
    once, often = learn(0), learn(50)
    assert once.bias == often.bias and once.buckets.tolist() == often.buckets.tolist() and once.values.tolist() == often.values.tolist()


def test_rates_are_compared_without_the_held_out_fifth(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, 20) + (" awful" if i % 2 else "")) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int")
    candidates = [Rates(l1=1000.0), Rates(alpha=1.0, l1=3.0)]
    nothing_learnt, learnt = try_rates(docs, labels, candidates)
    assert learnt < 0.2 < 0.6 < nothing_learnt
    wrong = labels.withColumn("toxic", F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")).cast("int"))
    assert try_rates(docs, wrong, candidates) == [nothing_learnt, learnt]
