"""Exact copies: against a brute-force grouping, and the filters' lossless merge."""

import hashlib
import re

import numpy as np

from pitwall.llm.exact_copies import drop_copies, mark_copies, merge, pack, unpack

# Made-up texts: equal up to white space, nearly equal, empty and null.
ROWS = [
    (5, "a b  c", "x"), (2, "a\tb\n c", "y"), (9, "a b c ", "x"), (7, None, None), (8, "", "x"), (3, "A b c", None),
    (1, "long " * 5000, "z"), (4, "long " * 5000, "z"), (4, "long " * 5000, "z"), (None, "a b c", "w"), (6, "alone", "w"),
]


def brute_force(rows):
    norm = [re.sub(r"[ \t-\r]+", " ", t or "") for _, t, _ in rows]
    out = []
    for (i, _, _), n in zip(rows, norm):
        ids = [r[0] for r, m in zip(rows, norm) if m == n]
        keep = min((x for x in ids if x is not None), default=None)
        out.append((i, keep, len(ids), i == keep, hashlib.sha256(n.encode()).hexdigest()))
    return sorted(out, key=str)


def test_marks_equal_brute_force(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, fingerprint string")
    assert sorted(map(tuple, mark_copies(docs).collect()), key=str) == brute_force(ROWS)


def test_kept_documents_have_all_columns(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, fingerprint string")
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 6, 7, 9]


def test_one_row_stays_of_each_text(spark):
    # Made-up rows: one read in twice, one whose text has no ids at all, and one id with two texts.
    rows = [(1, "a b", "x"), (1, "a  b", "y"), (2, "a b", "x"), (None, "c", "x"), (None, "c", "x"), (3, "d", "x"), (3, "e", "x"), (None, "f", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = [(r.doc_id, " ".join(r.text.split())) for r in drop_copies(docs).collect()]
    assert sorted(kept, key=str) == [(1, "a b"), (3, "d"), (3, "e"), (None, "c"), (None, "f")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert mark_copies(docs).count() == 0 and drop_copies(docs).count() == 0


def test_filters_merge_without_loss():
    rng = np.random.default_rng(0)
    # Made-up fingerprints, many of them with the same quotient.
    values = np.append(rng.integers(0, 2**56, 3000, dtype=np.uint64), rng.integers(2**55, 2**55 + 2**34, 500, dtype=np.uint64))
    parts = [rng.choice(values, 2000) for _ in range(3)]
    blocks = {}
    for p in parts:
        for row in pack(*merge(p, np.ones(len(p), np.int64)), block_bits=5):
            blocks.setdefault(row[0], []).append(unpack(*row))
    merged = [merge(*(np.concatenate(x) for x in zip(*b))) for _, b in sorted(blocks.items())]
    distinct, counts = np.unique(np.concatenate(parts), return_counts=True)
    assert (np.concatenate([m[0] for m in merged]) == distinct).all()
    assert (np.concatenate([m[1] for m in merged]) == counts).all()
