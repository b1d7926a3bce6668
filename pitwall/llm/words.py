"""Word hashes of whole Arrow text columns, computed over their bytes at once.

Texts are cut at separator bytes and every word becomes one 64-bit hash, so
that shingles, n-grams and phrase look-ups work on integer arrays.  Work goes
through the text in segments that end between words: memory follows the
segment size and the number of words, whatever the length of one document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 17
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

_powers: dict[int, np.ndarray] = {}


def byte_table(separators: bytes) -> np.ndarray:
    """What each byte counts as: 0 for a separator, A-Z as a-z, others as themselves."""
    table = np.arange(1, 257, dtype=np.uint64)
    table[65:91] += np.uint64(32)
    table[list(separators)] = 0
    return table


# Words between white space, and words of ASCII letters, digits and all other characters.
SPACE_WORDS = byte_table(b" \t\n\x0b\x0c\r")
ALNUM_WORDS = byte_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 .. n-1, modulo 2**64."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, SEGMENT_BYTES + 4096), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[int(base)] = known
    return known[:n]


@dataclass
class Words:
    """Words of all texts in order; text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    stems: np.ndarray | None = None

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and where each text starts and ends; null counts as empty."""
    texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array, table: np.ndarray = SPACE_WORDS, stem_bytes: int = 0) -> Words:
    """Hash every word of every text; with ``stem_bytes``, also each word's first bytes."""
    data, offsets = text_bytes(texts)
    hashes, stems, starts, begin = [], [], [], 0
    while begin < len(data):
        end = _cut(data, table, begin + SEGMENT_BYTES)
        inner = offsets[np.searchsorted(offsets, begin, "right") : np.searchsorted(offsets, end, "left")] - begin
        values = table[data[begin:end]]
        word = np.zeros(len(values) + 2, dtype=bool)
        word[1:-1] = values != 0
        first, last = word[1:] & ~word[:-1], word[:-1] & ~word[1:]
        touching = inner[word[inner] & word[inner + 1]]
        first[touching] = last[touching] = True
        s, e = np.flatnonzero(first), np.flatnonzero(last)
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _power(BASE, len(values)), out=sums[1:])
        back = _power(BASE_INVERSE, len(values))[s]
        hashes.append(mix((sums[e] - sums[s]) * back))
        if stem_bytes:
            stems.append(mix((sums[np.minimum(e, s + stem_bytes)] - sums[s]) * back))
        starts.append(s + begin)
        begin = end
    join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
    bounds = np.searchsorted(join(starts, np.int64), offsets, "left")
    return Words(join(hashes, np.uint64), bounds, join(stems, np.uint64) if stem_bytes else None)


def _cut(data: np.ndarray, table: np.ndarray, at: int) -> int:
    """The first separator at or after ``at``, or the end of the data."""
    while at < len(data):
        found = np.flatnonzero(table[data[at : at + 4096]] == 0)
        if len(found):
            return at + int(found[0])
        at += 4096
    return len(data)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the bounds of each text's runs.

    A text with fewer words has one run, its whole sequence; one without words has none.
    """
    counts = np.diff(words.bounds)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], n)
    last = np.repeat(words.bounds[1:], n)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * BASE + np.where(at + k < last, padded[at + k], np.uint64(0))
    return mix(total), bounds
