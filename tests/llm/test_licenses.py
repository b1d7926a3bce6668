"""Licence scans against a plain search of every word."""

import re

import pytest

from pitwall.llm.licenses import BASE, NOTICES, scan_licenses, words_of

# Made-up documents: phrases at both ends, broken by lines, cut off, repeated, across document borders.
TEXTS = [
    "Released under the MIT\nLicense.", "Apache", "License. mit license MIT license", None, "", "cc-by cc by-nc 4.0",
    "the gnu general public", "license of gnu General Public LICENSE, version 3 é gnu general public license",
    NOTICES[0][2], "word " * 9000 + NOTICES[1][2] + " word" * 9000, "apache apache license license",
]


def brute_force(text):
    words = words_of(text or "")
    places = sorted((i, label) for p, label in BASE.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split())
    first_last = (places[0][0], places[-1][0]) if places else (None, None)
    return len(words), len(places), *first_last, ",".join(sorted({x for _, x in places}))


def test_base_phrases_equal_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], "x")], "doc_id long, text string, labels string")
    rows = {r.doc_id: r for r in scan_licenses(docs.coalesce(1)).collect()}
    for i, text in enumerate(TEXTS):
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute_force(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
        assert (r.score > 0) == bool(r.labels)
    assert (rows[8].labels, rows[9].labels) == ("mit", "bsd") and rows[8].score == 1
    assert "cc-by-nc" in rows[5].labels and re.search("gpl-3", rows[7].labels)
    assert scan_licenses(docs.limit(0)).count() == 0


def test_a_notice_scores_alike_wherever_it_stands(spark):
    notice = NOTICES[0][2]
    texts = [notice, f"Permission is hereby granted free of charge, it says. {notice}", f"{notice} a b {notice[:60]}"]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.score for r in rows] == [1.0] * 3


def test_names_and_identifiers_of_common_licences(spark):
    expected = {
        "GNU Affero General Public License": "agpl", "the BSD 3-Clause License": "bsd", "Eclipse Public License": "epl", "CC0": "cc0",
        "SPDX-License-Identifier: Apache-2.0": "apache", "see the Unlicense": "unlicense", "a license to drive": "",
    }
    rows = scan_licenses(spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")).collect()
    assert [r.labels for r in sorted(rows, key=lambda r: r.doc_id)] == list(expected.values())


def test_own_notices(spark):
    docs = spark.createDataFrame([(1, "Under the House Licence, 2nd edition"), (2, NOTICES[0][2])], "doc_id long, text string")
    found = scan_licenses(docs, notices=[("house", "house licence", "under the House Licence")]).collect()
    assert {r.doc_id: r.labels for r in found} == {1: "house", 2: ""}
    with pytest.raises(ValueError, match="lacks its key phrase"):
        scan_licenses(docs, notices=[("house", "house licence", "another text")])
