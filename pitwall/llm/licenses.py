"""Licence texts inside documents, through a positional index of rare words.

Every template is a licence notice with a key phrase that it cannot lack.  The
index holds, for each word of a key phrase, its places there.  How many
documents hold each of these few hundred words is counted over the whole
corpus; a document is then looked up by its rarest licence words only.  Two
rare words that stand at the right distance give the place where the phrase
must begin (their postings meet in the same relative position), and there the
whole phrase is verified word by word.  The rest of the notice around it gives
the score.  Since a phrase cannot occur without its own rarest words, no place
is missed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.tables import read_table
from pitwall.llm.words import ALNUM_WORDS, hash_words

PART = 256

# Phrases whose every place is counted, and their labels.
BASE = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Common licence notices: label, key phrase, and the notice that contains it.
NOTICES = [
    ("mit", "permission is hereby granted free of charge",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("bsd", "redistribution and use in source and binary forms",
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("apache", "licensed under the apache license version 2 0",
     "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    ("gpl-3", "gnu general public license version 3",
     "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "under the terms of the gnu general public license",
     "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "gnu lesser general public license",
     "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mpl", "mozilla public license",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("isc", "permission to use copy modify and or distribute this software",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("cc-by-nc", "cc by nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "cc by sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "creative commons attribution", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("unlicense", "released into the public domain", "This is free and unencumbered software released into the public domain"),
    ("unlicense", "the unlicense", "Released under the Unlicense"),
    ("agpl", "gnu affero general public license",
     "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("epl", "eclipse public license",
     "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    ("cc0", "cc0", "To the extent possible under law, the author has waived all copyright; see CC0 1.0 Universal"),
    ("bsd", "bsd license", "This software is distributed under the BSD License"),
    ("bsd", "bsd 2 clause", "Licensed under the BSD 2-Clause License"),
    ("bsd", "bsd 3 clause", "Licensed under the BSD 3-Clause License"),
    ("zlib", "provided as is without any express or implied warranty in no event will the authors",
     "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable"),
    ("bsl", "boost software license", "Distributed under the Boost Software License, Version 1.0"),
    ("artistic", "artistic license", "You may distribute it under the terms of the Artistic License"),
    ("ofl", "sil open font license", "This Font Software is licensed under the SIL Open Font License, Version 1.1"),
]

# Identifiers of the SPDX list, as source files name them, and their labels.
SPDX = {
    "AGPL-3.0": "agpl", "Apache-2.0": "apache", "Artistic-2.0": "artistic", "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd",
    "BSL-1.0": "bsl", "CC-BY-4.0": "cc-by", "CC-BY-NC-4.0": "cc-by-nc", "CC-BY-SA-4.0": "cc-by-sa", "CC0-1.0": "cc0", "EPL-2.0": "epl",
    "GPL-2.0": "gpl", "GPL-3.0": "gpl-3", "ISC": "isc", "LGPL-2.1": "lgpl", "LGPL-3.0": "lgpl", "MIT": "mit", "MPL-2.0": "mpl",
    "OFL-1.1": "ofl", "Unlicense": "unlicense", "Zlib": "zlib",
}
NOTICES += [(label, f"spdx license identifier {name}", f"SPDX-License-Identifier: {name}") for name, label in SPDX.items()]


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def _hashes(words: list[str]) -> np.ndarray:
    return hash_words(pa.array([" ".join(words)]), ALNUM_WORDS).hashes


@dataclass(frozen=True)
class Template:
    label: str
    base: bool
    phrase: np.ndarray  # word hashes of the key phrase
    notice: np.ndarray  # of the whole notice
    at: int  # where the phrase stands in the notice


def templates(notices: Iterable[tuple[str, str, str]] = NOTICES) -> list[Template]:
    """The base phrases and these notices (label, key phrase, notice) as word hashes."""
    out = [Template(label, True, _hashes(words_of(p)), _hashes(words_of(p)), 0) for p, label in BASE.items()]
    for label, phrase, notice in notices:
        key, whole = words_of(phrase), words_of(notice)
        at = next((i for i in range(len(whole)) if key and whole[i : i + len(key)] == key), None)
        if at is None:
            raise ValueError(f"the notice lacks its key phrase: {phrase!r}")
        out.append(Template(label, False, _hashes(key), _hashes(whole), at))
    return out


def vocabulary(known: list[Template]) -> np.ndarray:
    """All words of key phrases, in order of their hashes."""
    return np.unique(np.concatenate([t.phrase for t in known]))


def _lookup(words: np.ndarray, vocab: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of licence words, and which word stands there."""
    # The first bits rule out nearly all words before the exact search.
    maybe = np.zeros(1 << 16, bool)
    maybe[vocab >> np.uint64(48)] = True
    place = np.flatnonzero(maybe[words >> np.uint64(48)])
    word = np.minimum(np.searchsorted(vocab, words[place]), len(vocab) - 1)
    exact = vocab[word] == words[place]
    return place[exact], word[exact]


def document_frequencies(docs: DataFrame, vocab: np.ndarray) -> np.ndarray:
    """In how many texts each licence word occurs, over the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocab), np.int64)
        for batch in batches:
            for at in range(0, len(batch), PART):
                words = hash_words(batch.column(0).slice(at, PART), ALNUM_WORDS)
                place, word = _lookup(words.hashes, vocab)
                owner = np.searchsorted(words.bounds, place, "right")
                total += np.bincount(np.unique(owner * len(vocab) + word) % len(vocab), minlength=len(vocab))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocab))), pa.array(total)], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    out = np.zeros(len(vocab), np.int64)
    for r in counted.collect():  # one row per licence word
        out[r.word] = r.n
    return out


def find_phrase(template: Template, words: np.ndarray, places: dict[int, np.ndarray], rarity: dict[int, float]) -> np.ndarray:
    """Where the key phrase begins, by its two rarest words and then all of them."""
    phrase = template.phrase
    rarest = sorted(range(len(phrase)), key=lambda k: -rarity[int(phrase[k])])[:2]
    begins = [places.get(int(phrase[k]), np.empty(0, np.int64)) - k for k in rarest]
    begin = np.intersect1d(begins[0], begins[-1])
    begin = begin[(begin >= 0) & (begin + len(phrase) <= len(words))]
    for k in range(len(phrase)):
        begin = begin[words[begin + k] == phrase[k]]
    return begin


SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
)


def _scanner(known: list[Template], vocab: np.ndarray, idf: np.ndarray):
    rarity = dict(zip(vocab.tolist(), idf.tolist()))
    weights = [np.array([rarity.get(w, float(idf.max())) for w in t.notice.tolist()]) for t in known]

    def scores(t: Template, weight: np.ndarray, words: np.ndarray, begin: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For each place of the key phrase the part of the notice, weighted by rarity, that stands around it."""
        total = np.zeros(len(begin))
        for k, word in enumerate(t.notice):
            at = begin - t.at + k
            there = (at >= start) & (at < end)
            total += weight[k] * (there & (words[np.where(there, at, 0)] == word))
        return np.minimum(total / weight.sum(), 1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), PART):
                part = batch.slice(at, PART)
                size = len(part)
                words = hash_words(part.column(1), ALNUM_WORDS)
                place, word = _lookup(words.hashes, vocab)
                order = np.argsort(word, kind="stable")
                cut = np.searchsorted(word[order], np.arange(len(vocab) + 1))
                places = {int(v): place[order[a:b]] for v, a, b in zip(vocab, cut[:-1], cut[1:]) if b > a}
                labels: list[set[str]] = [set() for _ in range(size)]
                base_labels: list[set[str]] = [set() for _ in range(size)]
                n_base, last, best = np.zeros(size, np.int64), np.full(size, -1), np.zeros(size)
                first = np.full(size, len(words.hashes))
                for t, weight in zip(known, weights):
                    begin = find_phrase(t, words.hashes, places, rarity)
                    owner = np.searchsorted(words.bounds, begin, "right") - 1
                    inside = begin + len(t.phrase) <= words.bounds[owner + 1]
                    begin, owner = begin[inside], owner[inside]
                    start, end = words.bounds[owner], words.bounds[owner + 1]
                    np.maximum.at(best, owner, scores(t, weight, words.hashes, begin, start, end))
                    for doc in np.unique(owner).tolist():
                        labels[doc].add(t.label)
                        if t.base:
                            base_labels[doc].add(t.label)
                    if t.base:
                        n_base += np.bincount(owner, minlength=size)
                        np.minimum.at(first, owner, begin - start)
                        np.maximum.at(last, owner, begin - start)
                names = lambda sets: pa.array([",".join(sorted(x)) for x in sets], pa.string())
                ends = (pa.array(x, pa.int64(), mask=n_base == 0) for x in (first, last))
                numbers = (pa.array(x, pa.int64()) for x in (np.diff(words.bounds), n_base))
                columns = [part.column(0), *numbers, *ends, names(base_labels), names(labels), pa.array(best, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in SCHEMA.split(", ")])

    return scan


def scan_licenses(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", notices: Sequence[tuple[str, str, str]] = NOTICES
) -> DataFrame:
    """Licence phrases and notices in every document, one row per input row.

    Returns n_words, n_base (places of the base phrases), the first and last
    word where one begins (from 0), base_labels, labels (with those of the
    notices) and score: how much of the best-matching notice is there, 0 where
    none is.  ``notices`` are the licences to look for besides the base phrases:
    label, key phrase, and the notice that holds it.  Null texts count as empty.  Repeated rows give repeated results.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    known = templates(notices)
    vocab = vocabulary(known)
    counts = document_frequencies(texts, vocab)
    idf = np.log((counts.max() + 2) / (counts + 1))
    return texts.mapInArrow(_scanner(known, vocab, idf), SCHEMA)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences in all ``documents``."""
    return scan_licenses(read_table(spark, root, "documents"))
