"""Fingerprints against a plain count of bits, and their groups against all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import xxhash

from pitwall.llm import fingerprints as fp


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, prints, radius=3):
    """Smallest id reachable, by comparing all pairs again and again."""
    least = list(ids)
    changed = True
    while changed:
        changed = False
        for i, j in combinations(range(len(ids)), 2):
            if least[i] != least[j] and (prints[i] ^ prints[j]).bit_count() <= radius:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    return least


def made_up_rows():
    """Made-up texts: odd ones, and families whose members differ in a few words."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcÄeß|9") for _ in range(rng.randint(1, 6)))
    texts = [None, "", " \n\t", "One", "ONE two", "one  Two\x0bthree", "one two three", "  x", "Long wörd " * 4000]
    for n in (30, 200, 400):
        base = [word() for _ in range(n)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(n)] = word()
            texts.append(" ".join(copy))
    texts += texts[10:14]
    return list(zip(rng.sample(range(-50, 10_000), len(texts)), texts))


def test_every_close_pair_shares_a_table():
    for radius in (1, 2, 3):
        masks = fp.covering_masks(radius)
        pairs = combinations(range(64), radius)
        assert all(any(not mask & sum(1 << p for p in bits) for mask in masks) for bits in pairs)
        assert all(24 <= m.bit_count() <= 44 for m in masks)


def test_groups_equal_all_pairs(spark):
    rows = made_up_rows()
    prints = [plain_fingerprint(t) for _, t in rows]
    least = components([d for d, _ in rows], prints)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, bits string")
    got = fp.fingerprint_groups(docs).collect()
    assert {tuple(r) for r in got} == {(d, f"{p:016x}", c) for (d, _), p, c in zip(rows, prints, least)}
    assert len(got) == len(rows) and 3 < len(set(least)) < len(rows) - 20


def test_large_buckets_are_split(spark):
    # Made-up fingerprints: chains of close ones around two centres, in any of 12 bits.
    rng = random.Random(5)
    prints = sorted({c ^ sum(1 << rng.randrange(40, 52) for _ in range(6)) for c in (3, 2**63 + 7 * 2**20) for _ in range(60)})
    signed = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "bits long")
    for large in (4, 20_000):
        links = [(np.int64(r.a).view(np.uint64), np.int64(r.b).view(np.uint64)) for r in fp.fingerprint_links(signed, large=large).collect()]
        least = {p: p for p in prints}
        for _ in range(len(prints)):
            for a, b in links:
                least[int(a)] = least[int(b)] = min(least[int(a)], least[int(b)])
        assert [least[p] for p in prints] == components(prints, prints)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "q r s t u")], "doc_id long, text string")
    assert sorted([(r.doc_id, r.component_id) for r in fp.fingerprint_groups(docs).collect()], key=str) == [(4, 4), (4, 4), (None, 4), (None, None)]
    assert fp.fingerprint_groups(docs.limit(0)).count() == 0
