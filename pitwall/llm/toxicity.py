"""Toxicity of texts, by logistic regression over hashed words and word pairs.

Features of a text are its words, the first four bytes of each word (which
inflected forms share), pairs of neighbouring words and pairs with one word
between them (skip-grams).  A feature counts once however often it occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.linear import BUCKET_BITS, Rates, Weights, compare_rates, score, train
from pitwall.llm.tables import read_table, stored
from pitwall.llm.words import ALNUM_WORDS, hash_words, mix

TRAIN_DOCUMENTS = 16_384  # the most labelled documents that training uses
STEM_BYTES = 4
# Least log loss by ``try_rates``.  The L1 penalty is strong: few features of a long text matter at all.
RATES = Rates(alpha=1.0, l1=9.0, l2=0.1, epochs=4)
FOLDS = 5


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words, stems, neighbours and skip-grams of every text, each with value 1."""
    words = hash_words(texts, ALNUM_WORDS, STEM_BYTES)
    owner, h = words.owner(), words.hashes
    shift = np.uint64(64 - BUCKET_BITS)
    kinds = [(owner, h), (owner, mix(words.stems + np.uint64(1)))]
    for gap in (1, 2):
        together = owner[gap:] == owner[:-gap]
        kinds.append((owner[gap:][together], mix(h[:-gap] * np.uint64(2 * gap + 1) + h[gap:])[together]))
    bucket = np.concatenate([(x >> shift).astype(np.int32) for _, x in kinds])
    return np.concatenate([o for o, _ in kinds]), bucket, np.ones(len(bucket), np.float32)


def held_out(doc_id: str = "doc_id"):
    """One fifth of all ids, which training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_DOCUMENTS) -> DataFrame:
    """Texts to learn from (order, text, label): ``labels`` (doc_id, toxic 0/1) outside the held-out fifth.

    Of more than ``rows`` labels those with the smallest hashed ids are used.
    An id counts once: as toxic if any of its labels says so.
    """
    known = labels.where(~held_out() & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label")).withColumn("order", F.xxhash64("doc_id"))
    known = stored(known.orderBy("order").limit(rows), "toxicity-labels")
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_DOCUMENTS) -> Weights:
    """Learn from at most ``rows`` labelled texts outside the held-out fifth."""
    return train(training_texts(docs, labels, rows), word_features, RATES)


def try_rates(docs: DataFrame, labels: DataFrame, candidates: list[Rates], rows: int = TRAIN_DOCUMENTS) -> list[float]:
    """Each candidate's log loss by cross-validation among the training texts; the held-out fifth stays unseen."""
    return compare_rates(training_texts(docs, labels, rows), word_features, candidates)


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: doc_id, held_out, score (higher: likelier toxic) and predicted 0/1.

    Null and empty texts score the bias.  Rows without an id are scored and not
    held out; repeated rows score alike.  Without any labels all score 0.5.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = score(texts, word_features, train_toxicity(texts, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from ``labels``."""
    return toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
