"""Near copies against a brute-force comparison of all pairs; components against union-find."""

import os
import random
import re

import numpy as np
import pytest

from pitwall.llm import near_copies as nc
from pitwall.llm.components import connected_components
from pitwall.llm.key_filter import key_filter
from pitwall.llm.tables import stored, temporary_tables


def brute_force(rows, size, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        sets.append(runs)
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                root[max(find(i), find(j), key=lambda x: rows[x][0])] = min(find(i), find(j), key=lambda x: rows[x][0])
    return {(d, len(s), rows[find(i)][0], find(i) == i) for i, ((d, _), s) in enumerate(zip(rows, sets))}


def family_rows():
    """Made-up families: copies of copies with a few words changed, so that links form chains."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7)))
    texts = [None, "", " \n", "One two", "one TWO", "one two three", "x " * 3000]
    for n in (12, 60, 200):
        family = [[word() for _ in range(n)]]
        for _ in range(45):
            copy = list(rng.choice(family))
            for _ in range(rng.randint(0, max(1, n // 40))):
                copy[rng.randrange(n)] = word()
            family.append(copy)
        texts += [" ".join(f) for f in family]
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("percent, shingles, texts", [(85, nc.BLOCK_SHINGLES, nc.BLOCK_TEXTS), (85, 2000, 2000), (80, nc.BLOCK_SHINGLES, 15), (60, 10**9, 2000)])
def test_equals_brute_force(spark, monkeypatch, percent, shingles, texts):
    monkeypatch.setattr(nc, "BLOCK_SHINGLES", shingles)
    monkeypatch.setattr(nc, "BLOCK_TEXTS", texts)
    rows = family_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, band string")
    assert set(map(tuple, nc.near_copy_components(docs, size=3, percent=percent).collect())) == brute_force(rows, 3, percent)


@pytest.mark.parametrize("percent", [60, 80, 85, 95])
def test_pairs_at_the_limit_are_found(percent):
    """20,000 pairs of made-up sets just at the similarity: all share a band, and their sketches are close enough."""
    plan, rng = nc.Bands.of(percent), np.random.default_rng(percent)
    n, pairs = 2 * percent, 20_000
    # Of all samples, those that fall on a common shingle agree; this is what the similarity means.
    agree = rng.random((pairs, plan.samples)) < n / 200
    one = rng.integers(0, 2**32, (pairs, plan.samples), dtype=np.uint64)
    other = np.where(agree, one, rng.integers(0, 2**32, one.shape, dtype=np.uint64))
    assert (nc.band_keys(one, plan) == nc.band_keys(other, plan)).any(axis=1).all()
    apart = np.bitwise_count((nc.odd_sketches(one) ^ nc.odd_sketches(other)).view(np.uint64)).sum(axis=1)
    assert apart.max() <= plan.most_bits


def test_key_filter(spark):
    keys = spark.createDataFrame([(i * 7,) for i in range(500)] + [(None,)], "k long")
    rows = spark.range(5000).select("id", key_filter(keys)("id").alias("maybe"))
    passed = {r.id for r in rows.where("maybe").collect()}
    assert passed >= set(range(0, 3500, 7)) and len(passed) < 700
    assert rows.where("maybe is null").count() == 0
    assert not spark.range(5).where(key_filter(keys.limit(0))("id")).count()


def test_temporary_tables_are_emptied(spark):
    with temporary_tables(spark):
        gone, kept = stored(spark.range(5), "gone"), stored(spark.range(6), "kept", keep=True)
        assert gone.count() == 5
    read = lambda df: spark.read.parquet(df.inputFiles()[0].rsplit("/", 1)[0]).count()
    assert kept.count() == 6 and read(kept) == 6
    assert sum(spark.read.parquet(f.rsplit("/", 1)[0]).count() for f in gone.inputFiles()[:1] if os.path.exists(f.removeprefix("file://"))) == 0


def test_odd_rows(spark):
    text = "a b c d e f g h i j"
    docs = spark.createDataFrame([(None, text, 1), (None, text, 2), (3, text, 3), (3, "q r s t u v", 4), (5, text, 5), (6, None, 6)], "doc_id long, text string, kept int")
    kept = nc.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.kept for r in kept.collect()) == [1, 2, 3, 4, 6]
    assert nc.near_copy_components(docs.limit(0)).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(100, 180)] + [(1, i) for i in range(2, 60)] + [(7, 7), (200, 180), (60, 59), (300, 301)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(chain, "a long, b long")).collect()))
    expected = {i: 100 for i in [*range(100, 181), 200]} | {i: 1 for i in range(1, 61)} | {300: 300, 301: 300}
    assert found == expected
