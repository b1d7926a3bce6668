"""Collocations against a plain count of every phrase."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pitwall.llm import batches
from pitwall.llm import phrases as ph


def plain(rows, longest, least, top, covered):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                counts.update((lang, tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    out = []
    candidates = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    for (lang, p), a in candidates.items():
        cuts = [(1_000_000 * a * a // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        if not any(x == lang and len(q) > len(p) and inside(q) and 100 * b >= covered * a for (x, q), b in candidates.items()):
            out.append((lang, -score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return ranked


def made_up_rows():
    """Made-up texts of few words, so that phrases repeat; with breaks, odd white space and odd rows."""
    rng = random.Random(3)
    words = ["New", "york", "city", "é", "É", "a", "b", "the", "of", "x|y", "0", " ", "und"]
    breaks = [" ", " ", " ", "  ", "\t", ". ", "\n", "\x0b", ",", "! "]
    text = lambda n: "".join(rng.choices(words, range(1, 14))[0] + rng.choice(breaks) for _ in range(n))
    rows = [(rng.choice(["en", "en", "de", None, "und"]), text(rng.randint(0, 40))) for _ in range(150)]
    return rows + [("en", None), (None, ""), ("en", " .,\n"), ("fr", "word"), ("", "q r " * 12), ("en", "new york " * 3000)] + [rows[0]] * 3


@pytest.mark.parametrize("longest, filter_bits", [(3, 27), (3, 8), (4, 14), (2, 16)])
def test_equals_plain_count(spark, longest, filter_bits):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "z", 1) for r in rows], "lang string, text string, w1 string, n int").repartition(3)
    got = ph.collocations(docs, longest, least=5, top=40, covered=50, filter_bits=filter_bits).collect()
    assert len(got) > 20 and sorted(map(tuple, got)) == plain(rows, longest, 5, 40, 50)


def test_parts_add_up(monkeypatch):
    rows = made_up_rows()
    table = pa.table({"lang": [lang or "und" for lang, _ in rows], "text": pa.array([t for _, t in rows], pa.string())})

    def counted():
        total = Counter()
        for batch in ph._phrase_counter(3, 100, 4)(iter(table.to_batches())):
            for row in batch.to_pylist():
                rest = np.frombuffer(row["rest"], np.uint32).tolist()
                total.update({(row["block"], r): c for r, c in zip(rest, row["counts"])})
        return {k: min(c, 100) for k, c in total.items()}

    whole = counted()
    monkeypatch.setattr(ph, "PENDING", 300)
    monkeypatch.setattr(batches, "PORTION_BYTES", 500)
    assert whole == counted() and len(whole) > 500


def test_counting_takes_a_few_times_the_waiting_hashes():
    # Made-up texts of numbers: 1.2 million words, so 3.6 million phrases of 8 bytes wait to be counted.
    texts = [" ".join(map(str, range(i, i + 12_000))) for i in range(0, 1_200_000, 12_000)]
    rows = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    tracemalloc.start()
    try:
        assert sum(len(x) for batch in ph._phrase_counter(3, 10, 8)(iter([rows])) for x in batch.column("counts").to_pylist()) > 3_500_000
        assert tracemalloc.get_traced_memory()[1] < 4 * 8 * 3_600_000
    finally:
        tracemalloc.stop()


def test_sorted_hashes_are_squeezed_for_the_shuffle():
    rng = np.random.default_rng(5)
    for some in (rng.integers(0, 1 << 32, 30_000), [0], [(1 << 32) - 1], [0, 5, (1 << 32) - 1]):
        rest = np.unique(some).astype(np.uint32)
        counts = rng.choice(np.array([1, 2, 10], np.uint8), len(rest), p=[0.9, 0.08, 0.02])
        small = ph.squeeze(rest.tobytes(), counts.tobytes())
        back = ph.unsqueeze(*small)
        assert np.array_equal(back[0], rest) and np.array_equal(back[1], counts)
        assert len(rest) < 1000 or sum(map(len, small)) < 2.6 * len(rest)


def test_counts_beyond_64_bits(spark):
    # Products of these made-up counts pass 64 bits.
    row = spark.createDataFrame([(3_000_000_000, 4_000_000_000, 5_000_000_000)], "a long, l long, r long")
    assert row.selectExpr(ph.SCORE).first()[0] == 1_000_000 * 9 // 20


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert ph.collocations(docs).count() == 0
    assert ph.collocations(spark.createDataFrame([(None, None)], docs.schema)).count() == 0
