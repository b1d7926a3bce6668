"""Ranked search against a plain scoring of every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pitwall.llm import search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, top):
    counts = [(d, Counter(terms(t))) for d, t in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(w for _, c in counts for w in c)
    out = []
    for item in {i for i, _ in items}:
        words = {w for i, t in items if i == item for w in terms(t)}
        weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1))) for w in words}
        scores = []
        for d, c in counts:
            m = 10 + 90 * c.total() * n_docs // (n_words or 1)
            score = sum(weight[w] * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m)) for w in words if c[w])
            scores += [(-score, d)] if score and d is not None else []
        out += [(item, rank + 1, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:top])]
    return sorted(out, key=str)


def made_up_tables():
    """Made-up documents: groups of copies, very short and very long ones, odd rows."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdé9Z") for _ in range(rng.randint(1, 5))) for _ in range(300)]
    text = lambda n: rng.choice([" ", ", ", "_"]).join(rng.choices(words, [1 / (i + 1) for i in range(300)], k=n))
    texts = [text(rng.choice([1, 5, 40, 40, 200])) for _ in range(250)] + [None, "", " .-", text(20_000)]
    texts += [texts[7]] * 30 + [texts[12] + " more"] * 25
    docs = list(zip(rng.sample(range(-100, 5000), len(texts)), texts)) + [(None, texts[3])]
    items = [(i, text(rng.choice([2, 12, 30]))) for i in range(25)] + [(90, texts[7]), (91, texts[12]), (92, None), (93, "unheard"), (94, "a"), (94, "b é")]
    return docs + [docs[0], docs[0]], items


@pytest.mark.parametrize("at_once", [500, 7])
def test_equals_plain_scores(spark, monkeypatch, at_once):
    monkeypatch.setattr(search, "ITEMS_AT_ONCE", at_once)
    docs, items = made_up_tables()
    found = search.search_texts(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item int").repartition(3),
        spark.createDataFrame([(*i, "x") for i in items], "item_id int, text string, bound string"),
    )
    got = sorted(map(tuple, found.collect()), key=str)
    assert got == plain(docs, items, 10) and len(got) > 250


@pytest.mark.parametrize("bits_a_word, spare", [(8, 1.2), (1, 30)])
def test_bounds_are_never_too_low(monkeypatch, bits_a_word, spare):
    monkeypatch.setattr(search, "BITS_A_WORD", bits_a_word)
    monkeypatch.setattr(search, "BLOCK_BITS", 1 << 13)
    docs, rows = made_up_tables()
    docs = list(dict(d for d in docs if d[0] is not None).items())
    table = pa.table({"doc_id": pa.array([d for d, _ in docs], pa.int64()), "text": pa.array([t for _, t in docs], pa.string())})
    index = [r for b in search._index(iter(table.to_batches())) for r in b.to_pylist()]
    items = search.Items.read(rows)
    counts = [terms(t) for _, t in docs]
    items.mean_length = (sum(map(bool, counts)), sum(map(len, counts)))
    items.weights = np.full(len(items.words), 1000)
    exact = {}
    for (doc, _), words in zip(docs, counts):
        known, at = items.find(search.hash_words(pa.array([" ".join(words)]), search.ALNUM_WORDS).hashes)
        gains = 1000 * items.gain(np.bincount(at[known], minlength=len(items.words)), len(words))
        exact[doc] = np.array([gains[of].sum() for of in items.of])
    blocks = [r for r in index if r["n_slices"]]
    seen, bound, score = 0, 0, 0
    for block in blocks:
        slices = np.frombuffer(block["slices"], np.uint8).reshape(block["n_slices"], -1)
        bounds = search.upper_bounds(items, block["n_slices"], np.frombuffer(block["lengths"], np.int64), slices)
        real = np.array([exact[d] for d in np.frombuffer(block["doc_ids"], np.int64)]).T
        assert (bounds >= real).all()
        seen, bound, score = seen + real.shape[1], bound + bounds.sum(), score + real.sum()
    assert seen == sum(map(bool, counts)) and len(blocks) > 4 and score <= bound < spare * score


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert search.search_texts(docs.limit(0), items).count() == 0
    assert search.search_texts(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in search.search_texts(docs, items).collect()] == [("x", 1, 1)]
