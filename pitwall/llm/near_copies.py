"""Near copies of documents: MinHash bands, odd sketches, then full word sets.

1. Every text becomes a set of shingles (runs of words), MinHash samples of it,
   band keys of a few samples each, and an odd sketch: a bitmap in which each
   sample flips one bit.  Texts with equal sets become one node.
2. Texts that share a band key are candidates.  The XOR of two odd sketches has
   few bits set when most samples agree; a text stays in a band only if some
   other text there is that close.
3. Full sets of what remains are compared exactly.  A band travels as a whole,
   once for all bands with the same texts; one too large for a task is cut into
   blocks and every two blocks meet in a task of their own.  Each task returns
   a spanning forest of the links it finds, never all pairs.
4. Connected components of the links name the copies.

The numbers of bands and samples follow from the similarity asked for, such that
two texts just at it are missed at most once in a million pairs (``Bands``).
"""

from __future__ import annotations

import hashlib
import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.batches import portions
from pitwall.llm.components import connected_components
from pitwall.llm.key_filter import key_filter
from pitwall.llm.skew import join_by_group
from pitwall.llm.tables import read_table, stored, temporary_tables
from pitwall.llm.words import hash_words, mix, shingles

MOST_MISSED = 1e-6
SKETCH_BITS = 256
BLOCK_SHINGLES, BLOCK_TEXTS = 300_000, 1000
# Arrays over all words of a portion take about ten times its bytes.
PORTION_BYTES = 2 << 20

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch array<long>"


@dataclass(frozen=True)
class Bands:
    """How many bands of how many samples find texts of a similarity, and how far their sketches may differ."""

    rows: int
    bands: int
    most_bits: int

    @staticmethod
    def of(percent: int) -> Bands:
        if not 50 <= percent <= 100:
            raise ValueError("percent must lie between 50 and 100")
        same = percent / 100
        rows = 4 if percent >= 75 else 3 if percent >= 60 else 2
        bands = 1 if percent == 100 else math.ceil(math.log(MOST_MISSED / 2) / math.log(1 - same**rows))
        # A differing sample flips at most two bits.  More samples than this differ once in two million pairs.
        n, most, chance = rows * bands, 0, same ** (rows * bands)
        while chance < 1 - MOST_MISSED / 2:
            most += 1
            chance += math.comb(n, most) * (1 - same) ** most * same ** (n - most)
        return Bands(rows, bands, 2 * most)

    @property
    def samples(self) -> int:
        return self.rows * self.bands


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted, distinct shingle hashes of every text."""
    hashes, bounds = shingles(hash_words(texts), size)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def samples(shingle_set: np.ndarray, n: int) -> np.ndarray:
    """The smallest value of the set under each of ``n`` hash functions."""
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(n, 2**32 - 1, np.uint64)
    for at in range(0, len(shingle_set), 4096):
        part = (shingle_set[at : at + 4096, None] * factors) >> np.uint64(32)
        np.minimum(least, part.min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray, plan: Bands) -> np.ndarray:
    """One key per band and text, of the band's samples and its number."""
    parts = least.reshape(len(least), plan.bands, plan.rows)
    keys = np.broadcast_to(np.arange(plan.bands, dtype=np.uint64), (len(least), plan.bands))
    for r in range(plan.rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, r])
    return keys


def odd_sketches(least: np.ndarray) -> np.ndarray:
    """A bitmap per text: whether an odd number of its samples fell on each bit."""
    number = np.arange(least.shape[1], dtype=np.uint64) << np.uint64(32)
    bits = (mix(least + number) % np.uint64(SKETCH_BITS)).astype(np.int64)
    flat = (bits + np.arange(len(least))[:, None] * SKETCH_BITS).ravel()
    odd = np.bincount(flat, minlength=len(least) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(least), SKETCH_BITS // 64)


def _set_key(shingle_set: np.ndarray) -> bytes:
    return hashlib.blake2b(shingle_set.tobytes(), digest_size=16).digest()


def _sketcher(size: int, plan: Bands):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, most=PORTION_BYTES):
            sets = shingle_sets(batch.column(1), size)
            least = np.array([samples(s, plan.samples) for s in sets]).reshape(-1, plan.samples)
            lists = lambda x: pa.ListArray.from_arrays(
                pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.view(np.int64).ravel())
            )
            columns = [
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_key(s) for s in sets], pa.binary()),
                lists(band_keys(least, plan)), lists(odd_sketches(least)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "bands", "sketch"])

    return sketch


def _key_reader(size: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, most=PORTION_BYTES):
            keys = pa.array([_set_key(s) for s in shingle_sets(batch.column(1), size)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), keys, batch.column(1)], ["node", "set_key", "text"])

    return read


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one it is connected with by links: 100 * common >= percent * all."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    renumber = np.cumsum(count > 1) - 1
    owner, column = owner[shared], renumber[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [at, at + 2048])
        has = np.zeros((len(sets), 2048), np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        common += has @ has.T
    links = np.empty(common.shape, bool)
    for at in range(0, len(sets), 256):
        part = common[at : at + 256].astype(np.int64)
        links[at : at + 256] = 100 * part >= percent * (sizes[at : at + 256, None] + sizes - part)
    root = np.full(len(sets), -1)
    for i in range(len(sets)):
        reached = np.array([i]) if root[i] < 0 else np.empty(0, np.int64)
        while len(reached):
            root[reached] = i
            reached = np.flatnonzero(links[reached].any(axis=0) & (root < 0))
    return root


def _linker(size: int, percent: int):
    def link(group: pd.DataFrame) -> pd.DataFrame:
        nodes = group["node"].to_numpy()
        root = linked(shingle_sets(pa.array(group["text"], pa.string()), size), percent)
        own = root == np.arange(len(root))
        return pd.DataFrame({"a": nodes[~own], "b": nodes[root[~own]]})

    return link


def candidate_groups(nodes: DataFrame, plan: Bands) -> DataFrame:
    """Texts whose full sets have to meet: band, part, node (a row per task that needs the node)."""
    bands = nodes.select(F.explode("bands").alias("band"), "node")
    shared = stored(bands.groupBy("band").count().where("count > 1").select("band"), "shared-bands")
    # Most bands hold one text.  They are told apart before anything is shuffled, and sketches join what is left.
    rows = bands.where(key_filter(shared)("band")).join(shared, "band", "left_semi")
    words = range(SKETCH_BITS // 64)
    sketches = nodes.select("node", "n_shingles", *(F.col("sketch")[i].alias(f"s{i}") for i in words))
    rows = stored(stored(rows, "band-texts").join(sketches, "node"), "band-members")
    other = rows.select(F.col("band").alias("in_band"), F.col("node").alias("other"), *(F.col(f"s{i}").alias(f"o{i}") for i in words))
    bits = reduce(operator.add, (F.bit_count(F.col(f"s{i}").bitwiseXOR(F.col(f"o{i}"))) for i in words))
    close = (F.col("band") == F.col("in_band")) & (F.col("node") != F.col("other")) & (bits <= plan.most_bits)
    close = stored(rows.join(other, close, "left_semi").select("band", "node", "n_shingles"), "close-members")
    # Bands with the same texts need only one comparison.
    bands = close.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("texts"), F.sum("n_shingles").alias("size")
    )
    bands = bands.groupBy("n", "texts", "size").agg(F.min("band").alias("band"))
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK_SHINGLES, F.col("n") / BLOCK_TEXTS)).alias("blocks")
    bands = stored(bands.select("band", blocks), "compared-bands")
    block = F.pmod(F.xxhash64("node", F.lit("block")), F.col("blocks"))
    parts = close.join(bands, "band").withColumn("block", block)
    parts = parts.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return parts.select("band", F.struct(F.least("block", "with").alias("x"), F.greatest("block", "with").alias("y")).alias("part"), "node")


def near_copy_components(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest id reachable) and kept.

    Words are what stands between white space, A-Z as a-z; a text of fewer than
    ``size`` words is one shingle.  Two texts are linked when ``100 * common >=
    percent * all`` of their distinct shingles; ``percent`` is at least 50.  Empty
    and null texts have no shingles and are linked with nothing.  Rows that repeat
    an id count as parts of one document.  Documents without an id are linked with
    nothing and kept.
    """
    plan = Bands.of(percent)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(_sketcher(size, plan), SKETCH_SCHEMA), "text-sketches")
    real = sketches.where("n_shingles > 0 and doc_id is not null")
    with temporary_tables(docs.sparkSession):
        nodes = real.groupBy("set_key", "n_shingles", "bands", "sketch").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("n_rows"))
        nodes = stored(nodes, "distinct-sets")
        groups = stored(candidate_groups(nodes, plan), "candidate-groups")
        wanted = stored(groups.select(F.col("node").alias("doc_id")).distinct(), "compared-texts")
        # Only texts that are compared leave their place.
        full = texts.where(key_filter(wanted)("doc_id")).join(wanted, "doc_id", "left_semi").select("doc_id", "text")
        full = full.mapInArrow(_key_reader(size), "node long, set_key binary, text string")
        # Of rows that repeat an id, the one whose set the node stands for; texts take less room than their sets.
        full = stored(full.join(nodes.select("node", "set_key"), ["node", "set_key"], "left_semi"), "full-texts")
        links = groups.join(full.select("node", "text"), "node").groupBy("band", "part").applyInPandas(_linker(size, percent), "a long, b long")
        same = join_by_group(real.select("doc_id", "set_key"), nodes.where("n_rows > 1").select("set_key", "node", "n_rows"), "set_key")
        same = same.select(F.col("doc_id").alias("a"), F.col("node").alias("b")).where("a <> b")
        found = connected_components(links.union(same))
        found = stored(found.withColumnRenamed("node", "doc_id"), "near-copies", keep=True)
    component = F.coalesce("component", "doc_id")
    return sketches.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def drop_near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = 5, percent: int = 80) -> DataFrame:
    """The documents that ``near_copy_components`` keeps, with all their columns."""
    dropped = near_copy_components(docs, text, doc_id, size, percent).where("not kept").select(F.col("doc_id").alias("dropped"))
    dropped = stored(dropped.distinct(), "dropped-copies")
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).cast("long").alias("doc_id"))
    rows = rows.withColumn("maybe", F.coalesce(key_filter(dropped)("doc_id"), F.lit(False)))
    left = rows.where("maybe").join(dropped, F.col("doc_id") == F.col("dropped"), "left_anti")
    return rows.where("not maybe").select("row.*").union(left.select("row.*"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all ``documents``: three-word shingles, 85 % in common."""
    return near_copy_components(read_table(spark, root, "documents"), size=3, percent=85)
