"""A quality classifier without hand-made labels.

Simple checks vote on every document: clean, junk, or no opinion.  They
overlap and err.  Expectation-maximisation over how often each combination of
votes occurs estimates how reliable every check is, and with that how likely
each combination means a clean text.  These posterior labels train a linear
scorer over the shapes of words, which also judges texts the checks miss.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.linear import BUCKET_BITS, Rates, score, train
from pitwall.llm.quality_rules import measure
from pitwall.llm.tables import read_table, stored
from pitwall.llm.words import hash_words, mix

TRAIN_DOCUMENTS = 16_384  # the most documents that train the scorer; the checks vote on all
CLEAN, JUNK, SILENT = 1, 0, 2


def _shapes() -> np.ndarray:
    """Bytes by kind: capitals, other letters, digits, and every other sign as itself."""
    table = np.arange(1, 257, dtype=np.uint64)
    table[65:91], table[97:123], table[128:], table[48:58] = 300, 301, 301, 302
    table[[9, 10, 11, 12, 13, 32]] = 0
    return table


SHAPES = _shapes()


def shape_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shapes of words and pairs, and words that repeat the one before, as shares of the text's words."""
    words, shapes = hash_words(texts), hash_words(texts, SHAPES)
    owner, h = shapes.owner(), shapes.hashes
    next_ = owner[1:] == owner[:-1]
    pair = mix(h[:-1] * np.uint64(3) + h[1:])[next_]
    again = np.flatnonzero(next_ & (words.hashes[1:] == words.hashes[:-1])) + 1
    wordless = np.flatnonzero(np.diff(shapes.bounds) == 0)
    same, none = mix(np.array([1], np.uint64)), mix(np.array([2], np.uint64))
    owner = np.concatenate([owner, owner[1:][next_], owner[again], wordless])
    bucket = np.concatenate([h, pair, np.repeat(same, len(again)), np.repeat(none, len(wordless))]) >> np.uint64(64 - BUCKET_BITS)
    key = (owner.astype(np.int64) << BUCKET_BITS) | bucket.astype(np.int64)
    key, count = np.unique(key, return_counts=True)
    owner = key >> BUCKET_BITS
    share = count / np.maximum(np.diff(shapes.bounds), 1)[owner]
    return owner, (key & ((1 << BUCKET_BITS) - 1)).astype(np.int32), (10 * share).astype(np.float32)


def _vote(junk: Column, clean: Column) -> Column:
    return F.when(junk, JUNK).when(clean, CLEAN).otherwise(SILENT)


def votes() -> list[Column]:
    """The checks, over the columns of ``measure``."""
    share = lambda n: F.coalesce(F.try_divide(n, "n_words"), F.lit(0.0))
    c = F.col
    return [
        _vote(c("n_words") == 0, c("n_words") >= 50),
        _vote(c("mean_word_chars").isNull() | ~c("mean_word_chars").between(2.5, 12), c("mean_word_chars").between(3.5, 9)),
        _vote(c("symbol_share") > 0.03, c("symbol_share") < 0.003),
        _vote(c("upper_share") > 0.3, c("upper_share") < 0.08),
        _vote(c("dup_line_share") > 0.4, c("dup_line_share") == 0),
        _vote(share("n_repeat_words") > 0.3, share("n_repeat_words") == 0),
    ]


def posteriors(patterns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How likely each combination of votes means clean, and each check's table of votes by class.

    ``patterns`` holds a row per combination and a column per check.  Checks
    look for different faults, so most objections stand alone and would be
    voted down.  The prior belief that a check rarely objects to a clean text
    therefore weighs as much as the data.  Steps go on until nothing changes.
    """
    size = patterns.shape[1]

    def tables(clean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sides = np.stack([clean, 1 - clean], 1) * counts[:, None]
        return sides.sum(0) + 1, np.stack([[sides[patterns[:, k] == v].sum(0) + 0.1 for v in range(3)] for k in range(size)])

    clean = np.where((patterns == JUNK).any(1), 0.05, 0.95)
    believed = tables(clean)
    before = np.full_like(clean, np.inf)
    while np.abs(clean - before).max() >= 1e-9:
        share, given = (a + b for a, b in zip(tables(clean), believed))
        given /= given.sum(1, keepdims=True)
        logs = np.log(share) + sum(np.log(given[k][patterns[:, k]]) for k in range(size))
        before, clean = clean, 1 / (1 + np.exp(np.clip(logs[:, 1] - logs[:, 0], -50, 50)))
    return clean, given


def weak_labels(docs: DataFrame) -> DataFrame:
    """doc_id and label, the probability that the checks' votes mean a clean text."""
    checks = votes()
    voted = measure(docs).select("row.doc_id", F.array(*(v.cast("int") for v in checks)).alias("votes"))
    voted = stored(voted, "quality-votes")
    counts = voted.groupBy("votes").count().collect()  # at most 3 ** len(checks) rows
    if not counts:
        return voted.select("doc_id", F.lit(1.0).alias("label"))
    clean, _ = posteriors(np.array([r.votes for r in counts]), np.array([r["count"] for r in counts], float))
    rows = [(r.votes, float(p)) for r, p in zip(counts, clean)]
    return voted.join(F.broadcast(docs.sparkSession.createDataFrame(rows, "votes array<int>, label double")), "votes").select("doc_id", "label")


def classify_quality(docs: DataFrame, rows: int = TRAIN_DOCUMENTS) -> DataFrame:
    """Score every document: doc_id, score (higher: likelier clean) and kept.

    The scorer learns from the ``rows`` documents with the smallest hashed ids.
    Null texts count as empty, and are junk.  Rows without an id are scored
    but not learnt from; repeated rows score alike.
    """
    labels = weak_labels(docs).where("doc_id is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    labels = labels.withColumn("order", F.xxhash64("doc_id"))
    chosen = stored(labels.orderBy("order").limit(rows), "quality-labels")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    weights = train(texts.join(F.broadcast(chosen), "doc_id"), shape_features, Rates(alpha=0.5, l1=0.5))
    return score(texts, shape_features, weights).select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all ``documents``."""
    return classify_quality(read_table(spark, root, "documents"))
