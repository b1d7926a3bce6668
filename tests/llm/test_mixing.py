"""Poisson replication: counts follow the distribution, shares follow the weights."""

import math
from collections import Counter

import pytest

from pitwall.llm.mixing import mix_sources, mixed_documents, poisson_steps


@pytest.mark.parametrize("mean", [0.0, 0.3, 2.0, 50.0, 5000.0])
def test_steps_are_the_poisson_distribution(mean):
    first, steps = poisson_steps(mean)
    assert first + sum(1 - s for s in steps) == pytest.approx(mean, abs=1e-6 * max(mean, 1))
    assert steps[-1] == pytest.approx(1, abs=1e-9)
    if mean == 2.0:
        assert steps[:2] == pytest.approx([math.exp(-2), 3 * math.exp(-2)])


def test_sources_reach_their_weights(spark):
    rows = [(i, "ten chars!", "big" if i % 10 else "small", 1) for i in range(20000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    mixed = mix_sources(docs, {"big": 1, "small": 3}).select("row.*", "copy").collect()
    n = Counter(r["source"] for r in mixed)
    assert n["small"] / len(mixed) == pytest.approx(0.75, abs=0.02)
    assert len(mixed) == pytest.approx(20000, rel=0.05)
    assert len({r["doc_id"] for r in mixed if r["source"] == "small"}) > 1990
    again = mix_sources(docs, {"big": 1, "small": 3}).select("row.doc_id").collect()
    assert Counter(r["doc_id"] for r in mixed) == Counter(r["doc_id"] for r in again)
    assert [r["doc_id"] for r in mixed] != sorted(r["doc_id"] for r in mixed)


def test_odd_rows(spark):
    rows = [(None, "a", None), (1, None, "x"), (1, None, "x"), (2, "b" * 100000, "y"), (3, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mix_sources(docs).select("row.*").collect()
    assert {tuple(r) for r in out} <= set(rows)
    assert mix_sources(docs.limit(0)).count() == 0


def test_a_column_named_copy_gives_way(spark, scratch):
    docs = spark.createDataFrame([(i, "some text", "s", "old") for i in range(50)], "doc_id long, text string, source string, copy string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    mixed = mixed_documents(spark, scratch)
    assert mixed.columns == ["doc_id", "text", "source", "copy"] and mixed.where("copy = 1").count() > 0
