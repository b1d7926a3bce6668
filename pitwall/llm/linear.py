"""Linear scoring of texts over hashed features, trained by FTRL-proximal.

FTRL-proximal gives every feature its own learning rate and keeps a weight at
zero until its gradients outweigh the L1 penalty.  Of a million buckets a few
thousand get a weight, which is all that a scoring task receives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 20
PART = 256  # texts that are turned into features together

# Texts to (text number, bucket, value) of every feature, in the order of the texts.
Features = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Rates:
    alpha: float = 0.1
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 1.0
    epochs: int = 3


@dataclass(frozen=True)
class Weights:
    """The features that count: sorted buckets, their weights, and the bias."""

    buckets: np.ndarray
    values: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << BUCKET_BITS, np.float32)
        out[self.buckets] = self.values
        return out


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(examples: list[tuple[np.ndarray, np.ndarray, float]], rates: Rates) -> Weights:
    """Fit to (distinct buckets, values, label between 0 and 1) in the given order."""
    z, n = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    bias = seen = 0.0
    for _ in range(rates.epochs):
        for buckets, values, label in examples:
            zb, nb = z[buckets], n[buckets]
            root = np.sqrt(nb)
            w = -np.sign(zb) * np.maximum(np.abs(zb) - rates.l1, 0) / ((rates.beta + root) / rates.alpha + rates.l2)
            error = sigmoid(w @ values + bias) - label
            g = error * values
            n[buckets] = nb + g * g
            z[buckets] = zb + g - (np.sqrt(nb + g * g) - root) / rates.alpha * w
            seen += error * error
            bias -= rates.alpha * error / (rates.beta + np.sqrt(seen))
    w = -np.sign(z) * np.maximum(np.abs(z) - rates.l1, 0) / ((rates.beta + np.sqrt(n)) / rates.alpha + rates.l2)
    used = np.flatnonzero(w)
    return Weights(used.astype(np.int32), w[used].astype(np.float32), float(bias))


def distinct(owner: np.ndarray, bucket: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One entry per text and bucket; all entries of a pair have the same value."""
    key, first = np.unique((owner.astype(np.int64) << BUCKET_BITS) | bucket.astype(np.int64), return_index=True)
    return key >> BUCKET_BITS, key & ((1 << BUCKET_BITS) - 1), value[first]


def describe(examples: DataFrame, features: Features) -> DataFrame:
    """Features of ``examples`` (order long, text, label double), made where the texts lie.

    Of rows with the same order one is used.
    """

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), PART):
                part = batch.slice(at, PART)
                owner, bucket, value = distinct(*features(part.column(1)))
                cut = np.searchsorted(owner, np.arange(len(part) + 1))
                rows = [(bucket[a:b].astype(np.int32).tobytes(), value[a:b].astype(np.float32).tobytes()) for a, b in zip(cut[:-1], cut[1:])]
                columns = [part.column(0), part.column(2), *(pa.array(c, pa.binary()) for c in zip(*rows))]
                yield pa.RecordBatch.from_arrays(columns, ["order", "label", "buckets", "values"])

    one = examples.groupBy("order").agg(F.min(F.struct(F.coalesce("text", F.lit("")).alias("text"), "label")).alias("row"))
    return one.select("order", "row.text", "row.label").mapInArrow(make, "order long, label double, buckets binary, values binary")


def in_order(batches: Iterable[pa.RecordBatch]) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Described examples as ``fit`` takes them, sorted by ``order``."""
    fields = ["order", "label", "buckets", "values"]
    rows = sorted((r for batch in batches for r in zip(*(batch.column(c).to_pylist() for c in fields))), key=lambda r: r[:2])
    return [(np.frombuffer(b, np.int32), np.frombuffer(v, np.float32), y) for _, y, b, v in rows]


def train(examples: DataFrame, features: Features, rates: Rates = Rates()) -> Weights:
    """Fit to ``examples`` (order long, text, label double), a sample of bounded size.

    One task fits the weights, in the order of ``order``.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = fit(in_order(batches), rates)
        columns = [pa.array([found.buckets.tobytes()]), pa.array([found.values.tobytes()]), pa.array([found.bias])]
        yield pa.RecordBatch.from_arrays(columns, ["buckets", "values", "bias"])

    row = describe(examples, features).repartition(1).mapInArrow(learn, "buckets binary, values binary, bias double").first()
    if row is None:
        return Weights(np.empty(0, np.int32), np.empty(0, np.float32), 0.0)
    return Weights(np.frombuffer(row.buckets, np.int32), np.frombuffer(row["values"], np.float32), row.bias)


def compare_rates(examples: DataFrame, features: Features, candidates: list[Rates], folds: int = 4) -> list[float]:
    """The mean log loss of each candidate on examples left out of training.

    Every example is left out once.  ``examples`` is a sample of bounded size, as in
    ``train``; one task tries one candidate.
    """

    def attempt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        number, rows = batches[0].column("candidate")[0].as_py(), in_order(batches)
        loss = 0.0
        for fold in range(folds):
            weights = fit([r for i, r in enumerate(rows) if i % folds != fold], candidates[number])
            dense = weights.dense().astype(np.float64)
            for buckets, values, label in rows[fold::folds]:
                chance = sigmoid(dense[buckets] @ values + weights.bias)
                loss -= np.log(chance if label > 0.5 else 1 - chance)
        yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([float(loss) / len(rows)])], ["candidate", "loss"])

    numbers = F.explode(F.sequence(F.lit(0), F.lit(len(candidates) - 1))).alias("candidate")
    tried = describe(examples, features).select("*", numbers).groupBy("candidate").applyInArrow(attempt, "candidate int, loss double")
    losses = {r.candidate: r.loss for r in tried.collect()}
    return [losses[i] for i in range(len(candidates))]


def score(docs: DataFrame, features: Features, weights: Weights) -> DataFrame:
    """``docs`` (doc_id long, text) to doc_id and score between 0 and 1."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = shared.value.dense()
        for batch in batches:
            for at in range(0, len(batch), PART):
                part = batch.slice(at, PART)
                owner, bucket, value = features(part.column(1))
                counts = np.flatnonzero(dense[bucket])  # few features have a weight
                owner, bucket, value = distinct(owner[counts], bucket[counts], value[counts])
                total = np.bincount(owner, dense[bucket] * value, minlength=len(part)) + shared.value.bias
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sigmoid(total))], ["doc_id", "score"])

    return docs.mapInArrow(apply, "doc_id long, score double")
