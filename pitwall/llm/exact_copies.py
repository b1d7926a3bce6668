"""Exact copies of documents, found with counting quotient filters.

Texts are equal when they are identical after each run of white space becomes
one space.  Every partition puts the fingerprints of its texts into a counting
quotient filter.  A fingerprint's upper bits, the quotient, aren't stored: a
bitmap marks the quotients that occur, and the remainders follow in their order,
with a bit on the last one of each quotient's run and a counter beside each.
Filters of all partitions merge without loss by their sorted remainders.  Only
texts whose fingerprint counts more than once are then compared byte by byte.

A text that fills a third of the corpus adds one entry per partition to the
filters and one row per partition to the comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.key_filter import key_filter
from pitwall.llm.skew import join_by_group
from pitwall.llm.tables import SPACE, read_table, stored, whole_text

# A fingerprint has a block, a quotient within it, and a remainder.
FINGERPRINT_BITS, REMAINDER_BITS = 56, 32
FILTER_SCHEMA = "block long, occupied binary, run_ends binary, remainders binary, counts binary"


def normalised(text: str = "text") -> Column:
    """The text with every run of white space as one space."""
    # Single spaces, by far the most common run, need no replacement.
    return F.regexp_replace(whole_text(text), rf"[\t-\r]{SPACE}*| {SPACE}+", " ")


def fingerprint(text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - FINGERPRINT_BITS)


def pack(fingerprints: np.ndarray, counts: np.ndarray, block_bits: int) -> Iterator[tuple[int, bytes, bytes, bytes, bytes]]:
    """A quotient filter of sorted, distinct fingerprints, cut into blocks by their first bits."""
    quotient_bits = FINGERPRINT_BITS - REMAINDER_BITS - block_bits
    upper = (fingerprints >> np.uint64(REMAINDER_BITS)).astype(np.int64)
    remainders, run_ends = fingerprints.astype(np.uint32), np.append(upper[1:] != upper[:-1], True)[: len(upper)]
    edges = np.flatnonzero(np.diff(upper >> quotient_bits, prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:]):
        occupied = np.zeros(1 << quotient_bits, bool)
        occupied[upper[a:b] & (1 << quotient_bits) - 1] = True
        bits = (np.packbits(occupied).tobytes(), np.packbits(run_ends[a:b]).tobytes())
        yield int(upper[a] >> quotient_bits), *bits, remainders[a:b].tobytes(), counts[a:b].astype(np.int64).tobytes()


def unpack(block: int, occupied: bytes, run_ends: bytes, remainders: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints and counters that ``pack`` put into a block."""
    quotients = np.flatnonzero(np.unpackbits(np.frombuffer(occupied, np.uint8))) + block * 8 * len(occupied)
    low = np.frombuffer(remainders, np.uint32)
    ends = np.unpackbits(np.frombuffer(run_ends, np.uint8), count=len(low)).astype(np.int64)
    # An entry's run is the number of runs that ended before it.
    upper = quotients[np.cumsum(ends) - ends].astype(np.uint64)
    return upper << np.uint64(REMAINDER_BITS) | low, np.frombuffer(counts, np.int64)


def merge(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in order, their counters added."""
    distinct, place = np.unique(fingerprints, return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, place, counts)
    return distinct, total


def _builder(block_bits: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Parts double in size, so that every fingerprint is sorted a few times only.
        parts = []
        for batch in batches:
            new = batch.column(0).to_numpy(zero_copy_only=False).astype(np.uint64)
            parts.append(merge(new, np.ones(len(new), np.int64)))
            while len(parts) > 1 and len(parts[-2][0]) < 2 * len(parts[-1][0]):
                parts.append(_merged([parts.pop(), parts.pop()]))
        rows = list(pack(*_merged(parts), block_bits)) if parts else []
        if rows:
            kinds = (pa.int64(), *[pa.binary()] * 4)
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["block", "occupied", "run_ends", "remainders", "counts"])

    return build


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return merge(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))


def _repeated(group: pd.DataFrame) -> pd.DataFrame:
    fingerprints, counts = _merged([unpack(*row) for row in group.itertuples(index=False)])
    return pd.DataFrame({"fingerprint": fingerprints[counts > 1].view(np.int64)})


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Fingerprints (one long column) that occur more than once."""
    # Two blocks or more for each shuffle partition, so that blocks shrink as partitions are added.
    partitions = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    filters = fingerprints.mapInArrow(_builder(min(partitions.bit_length() + 1, 20)), FILTER_SCHEMA)
    return filters.groupBy("block").applyInPandas(_repeated, "fingerprint long")


def digests(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row doc_id, fingerprint and text_sha256 of the normalised text."""
    texts = docs.select(F.col(doc_id).alias("doc_id"), normalised(text).alias("text"))
    texts = texts.select("doc_id", fingerprint(F.col("text")).alias("fingerprint"), F.sha2("text", 256).alias("text_sha256"))
    return stored(texts, "text-digests")


def copy_groups(texts: DataFrame) -> DataFrame:
    """One row per normalised text that occurs more than once, from doc_id and text: text_sha256, keep_id, group_size."""
    groups = texts.groupBy("text").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return stored(groups.select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "copy-groups")


def mark_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Say for every row which document of its text stays.

    Returns doc_id, keep_id (smallest id of the equal texts), group_size, kept
    and text_sha256 (of the normalised text), one row per input row.  Null
    texts count as empty and equal each other.  Rows that repeat a doc_id get
    the same verdict; null ids never win over others, and a text that has only
    null ids keeps them all.  Other columns are not read.
    """
    rows = digests(docs, text, doc_id)
    repeated = stored(repeated_fingerprints(rows.select("fingerprint")), "repeated-fingerprints")
    texts = docs.select(F.col(doc_id).alias("doc_id"), normalised(text).alias("text"))
    groups = copy_groups(texts.where(key_filter(repeated)(fingerprint(F.col("text"))))).withColumn("n_rows", F.col("group_size"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return join_by_group(rows, groups, "text_sha256", how="left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row of each text, with all its columns.

    It is one with the smallest id; which one, if several rows share that id or
    if none has an id, is not defined.
    """
    repeated = stored(repeated_fingerprints(docs.select(fingerprint(normalised(text)).alias("fingerprint"))), "repeated-fingerprints")
    rows = docs.select(F.struct("*").alias("row")).withColumn("maybe", key_filter(repeated)(fingerprint(normalised(f"row.{text}"))))
    # Only rows whose text may occur more than once leave their place.
    some = stored(rows.where("maybe").select("row"), "texts-that-may-repeat")
    some = some.withColumn("text", normalised(f"row.{text}"))
    groups = copy_groups(some.select(F.col(f"row.{doc_id}").alias("doc_id"), "text")).withColumn("n_rows", F.col("group_size"))
    some = some.select("row", F.sha2("text", 256).alias("text_sha256"))
    some = join_by_group(some, groups, "text_sha256", how="left")
    some = some.where(F.col("group_size").isNull() | F.col(f"row.{doc_id}").eqNullSafe(F.col("keep_id")))
    some = stored(some.select("row", "text_sha256", "group_size"), "first-copies")
    # A text can have several rows left if they share an id or have none.
    several = some.where("group_size is not null").dropDuplicates(["text_sha256"])
    left = some.where("group_size is null").union(several).select("row.*")
    return rows.where("not maybe").select("row.*").union(left)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all ``documents``."""
    return mark_copies(read_table(spark, root, "documents"))
