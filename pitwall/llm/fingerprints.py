"""Near copies by fingerprint: SimHash, linked through covering bit masks.

A text's 64-bit fingerprint has a bit set where most of its word shingles'
hashes have it, so similar texts differ in few bits.  To find all pairs that
differ in at most ``radius`` bits, every bit position gets a non-zero vector of
``radius + 1`` binary digits, and every such vector ``a`` one mask: the positions
whose vector has an odd product with ``a``.  The vectors of ``radius`` differing
positions leave at least one ``a`` that is orthogonal to all of them, so under its
mask both fingerprints are equal.  Each mask is one table; no pair is missed.

Fingerprints that share a table's key are compared within it.  A key with very
many of them is split by a second covering of the bits that its mask leaves
open; after that so few bits are open that any bucket fits a task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.skew import join_by_group
from pitwall.llm.tables import read_table, stored

BITS = 64
SEED = 42
SEGMENT_BYTES = 1 << 20
LARGE_BUCKET = 20_000
_SPACE = re.compile(rb"[ \t-\r]")


def shingle_hashes(text: bytes | None, size: int) -> Iterator[np.ndarray]:
    """XXH64 of every run of ``size`` words, repeats included, in parts of bounded size.

    Words stand between white space, A-Z as a-z; runs are joined by single
    spaces.  A text with fewer words has one run, one without words none.
    """
    text, at, words, short = text or b"", 0, [], True
    while at < len(text):
        cut = _SPACE.search(text, at + SEGMENT_BYTES)
        end = cut.start() if cut else len(text)
        words += text[at:end].lower().split()
        at = end
        if len(words) >= size:
            yield _digests(words, size)
            words, short = words[len(words) - size + 1 :], False
    if short and words:
        yield _digests(words, len(words))


def _digests(words: list[bytes], size: int) -> np.ndarray:
    joined = b" ".join(words)
    after = np.cumsum([len(w) + 1 for w in words]).tolist()
    digest = xxhash.xxh64_intdigest
    runs = zip([0, *after], after[size - 1 :])
    return np.fromiter((digest(joined[a : b - 1], SEED) for a, b in runs), np.uint64, len(words) - size + 1)


def fingerprint(text: bytes | None, size: int = 3) -> int:
    """The bits that over half of the text's shingle hashes have set; 0 without words."""
    total, ones = 0, np.zeros(BITS, np.int64)
    for hashes in shingle_hashes(text, size):
        total += len(hashes)
        for at in range(0, len(hashes), 1 << 14):
            part = hashes[at : at + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _fingerprinter(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, size) for t in batch.column(1).cast(pa.binary()).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "bits"])

    return run


def covering_masks(radius: int, positions: list[int] | None = None) -> list[int]:
    """Bit masks over ``positions`` such that any ``radius`` of them are all left out by some mask."""
    positions = list(range(BITS)) if positions is None else positions
    vectors = 2 ** (radius + 1)
    odd = lambda a, i: (a & (i % (vectors - 1) + 1)).bit_count() % 2
    return [sum(1 << p for i, p in enumerate(positions) if odd(a, i)) for a in range(1, vectors)]


def _long(mask: int) -> Column:
    return F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("long")


def _buckets(prints: DataFrame, masks: Column) -> DataFrame:
    """``prints`` (bits) once per mask, with the bucket it falls into: mask and value."""
    rows = prints.select("bits", F.explode(masks).alias("mask"))
    return rows.withColumn("value", F.col("bits").bitwiseAND(F.col("mask")))


def _bucket_sizes(rows: DataFrame) -> DataFrame:
    """Buckets with two or more fingerprints; of those that hold the same ones, a single bucket."""
    sums = F.sum(F.xxhash64("bits").cast("decimal(38,0)")).alias("content")
    sizes = rows.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("n"), sums, F.min("bits").alias("low"), F.max("bits").alias("high"))
    once = sizes.where("n > 1").groupBy("n", "content", "low", "high").agg(F.min(F.struct("mask", "value")).alias("of"))
    return once.select("of.mask", "of.value", "n", "low", "high")


def linked(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the first one that it is connected with by links of at most ``radius`` bits."""
    root, unseen = np.arange(len(prints)), np.arange(len(prints))
    while len(unseen):
        front, first, unseen = unseen[:1], unseen[0], unseen[1:]
        while len(front) and len(unseen):
            n = 1 + 2_000_000 // len(unseen)
            near = (np.bitwise_count(prints[front[:n], None] ^ prints[unseen]) <= radius).any(axis=0)
            root[unseen[near]] = first
            front, unseen = np.concatenate([front[n:], unseen[near]]), unseen[~near]
    return root


def _linker(radius: int):
    def link(group: pd.DataFrame) -> pd.DataFrame:
        prints = group["bits"].to_numpy()
        root = linked(prints.view(np.uint64), radius)
        other = root != np.arange(len(root))
        return pd.DataFrame({"a": prints[other], "b": prints[root[other]]})

    return link


def _links_within(rows: DataFrame, sizes: DataFrame, radius: int) -> DataFrame:
    """Links inside the buckets of ``sizes``; those of two fingerprints need no task of their own."""
    larger = sizes.where("n > 2").select("mask", "value")
    members = rows.join(larger, ["mask", "value"], "left_semi").groupBy("mask", "value")
    close = F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= radius
    return members.applyInPandas(_linker(radius), "a long, b long").union(sizes.where(close & (F.col("n") == 2)).select("low", "high"))


def fingerprint_links(prints: DataFrame, radius: int = 3, large: int = LARGE_BUCKET) -> DataFrame:
    """Links (a, b) that connect all distinct ``prints`` (bits) at most ``radius`` bits apart.

    They form a spanning forest of every bucket, never all its pairs.  Buckets of
    over ``large`` fingerprints are split by the second covering.
    """
    tables = covering_masks(radius)
    rows = _buckets(prints, F.array(*map(_long, tables)))
    sizes = stored(_bucket_sizes(rows), "fingerprint-buckets")
    links = _links_within(rows, sizes.where(F.col("n") <= large), radius)
    too_large = sizes.where(F.col("n") > large)
    if too_large.isEmpty():
        return links
    finer = []
    for mask in tables:
        open_bits = [p for p in range(BITS) if not mask >> p & 1]
        finer += [_long(mask), F.array(*[_long(mask | more) for more in covering_masks(radius, open_bits)])]
    members = rows.join(too_large.select("mask", "value"), ["mask", "value"], "left_semi")
    parts = _buckets(members, F.element_at(F.create_map(*finer), F.col("mask")))
    return links.union(_links_within(parts, stored(_bucket_sizes(parts), "fingerprint-parts"), radius))


def fingerprint_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id (smallest id reachable).

    Documents are linked when their fingerprints differ in at most ``radius``
    bits.  Empty and null texts have fingerprint zero and are linked like any
    other.  Every row of a repeated id is returned; a group whose rows all lack an
    id has no component_id.  Other columns are not read.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    rows = stored(texts.mapInArrow(_fingerprinter(size), "doc_id long, bits long"), "fingerprints")
    distinct = stored(rows.groupBy("bits").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n_rows")), "distinct-fingerprints")
    found = connected_components(fingerprint_links(distinct.select("bits"), radius)).withColumnRenamed("node", "bits")
    found = stored(found.join(distinct.select("bits", "first"), "bits"), "linked-fingerprints")
    least = stored(found.groupBy("component").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("n_rows")), "fingerprint-components")
    named = join_by_group(found, least, "component").select("bits", "component_id")
    groups = distinct.join(named, "bits", "left").select("bits", F.coalesce("component_id", "first").alias("component_id"), "n_rows")
    found = join_by_group(rows, stored(groups, "fingerprint-groups"), "bits")
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all ``documents`` and the groups that they form."""
    return fingerprint_groups(read_table(spark, root, "documents"))
