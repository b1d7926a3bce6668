"""Ranked search of texts by the words of an item, with bit-sliced signatures.

The index keeps a Bloom signature of every document: a word sets a few bits, and
further ones for each number of places that it reaches (``PLACES``).  Documents of
like size form a block.  A block stores its signatures by slice: one bitmap over
its documents for each signature bit.  The bitmaps of a word, joined by AND, name
all documents that may hold it that often, and perhaps a few more.

1. The weighted sum of an item's bitmaps bounds every document's score from above.
2. The documents with the highest bounds are scored exactly.  The last of them
   that would be returned sets the bar.
3. All documents whose bound doesn't prove them to be below it are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.batches import portions
from pitwall.llm.tables import read_table, stored
from pitwall.llm.words import ALNUM_WORDS, hash_words, mix

BITS_A_WORD, HASHES = 8, 3
MOST_SLICES = 1 << 22
BLOCK_BITS = 1 << 25
ITEMS_AT_ONCE = 500
# The numbers of places that have bits of their own: 1, 2, 3, 4, 6, 8, 12, 16 ...
PLACES = [1, *(x for e in range(1, 30) for x in (1 << e, 3 << e - 1))]

INDEX_SCHEMA = "n_slices int, doc_ids binary, lengths binary, slices binary, words binary, holders binary, n_docs long, n_words long"


def signature_bits(words: np.ndarray, level: int, n_slices: int) -> np.ndarray:
    """The slices of each word at a level of ``PLACES``, one row per hash function."""
    first = mix(words + np.uint64(level))
    step = mix(first) | np.uint64(1)
    return np.array([((first + np.uint64(i) * step) >> np.uint64(20)) & np.uint64(n_slices - 1) for i in range(HASHES)], np.int64)


def _counted(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every text's length in words, and its distinct words: text, word hash, places."""
    found = hash_words(texts, ALNUM_WORDS)
    owner = found.owner()
    order = np.lexsort((found.hashes, owner))
    hashes, owner = found.hashes[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return np.diff(found.bounds), owner[at], hashes[at], np.diff(at, append=len(order))


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]
    for part in portions(batches):
        lengths, owner, words, places = _counted(part.column("text"))
        if not len(words):
            continue
        levels = [places >= p for p in PLACES[: np.searchsorted(PLACES, places.max(), "right")]]
        n_bits = np.bincount(owner, sum(map(np.int64, levels)), len(lengths))
        n_slices = np.minimum(BITS_A_WORD << np.ceil(np.log2(np.maximum(n_bits, 8))).astype(np.int64), MOST_SLICES)
        distinct, holders = np.unique(words, return_counts=True)
        totals = [distinct.tobytes(), holders.astype(np.int64).tobytes(), int((lengths > 0).sum()), int(lengths.sum())]
        yield pa.RecordBatch.from_pylist([dict(zip(names, [0, b"", b"", b"", *totals]))], _INDEX_ARROW)
        ids = part.column("doc_id")
        named = (lengths > 0) & ids.is_valid().to_numpy(zero_copy_only=False)
        ids = ids.fill_null(0).to_numpy()
        for size in np.unique(n_slices[named]):
            members = np.flatnonzero(named & (n_slices == size))
            members = members[np.argsort(ids[members], kind="stable")]
            step = max(8, BLOCK_BITS // int(size))
            for at in range(0, len(members), step):
                docs = members[at : at + step]
                column = np.full(len(lengths), -1)
                column[docs] = np.arange(len(docs))
                bits = np.zeros((size, len(docs)), bool)
                for level, reached in enumerate(levels):
                    entry = reached & (column[owner] >= 0)
                    bits[signature_bits(words[entry], level, size), column[owner[entry]]] = True
                row = [int(size), ids[docs].tobytes(), lengths[docs].tobytes(), np.packbits(bits, axis=1).tobytes(), b"", b"", 0, 0]
                yield pa.RecordBatch.from_pylist([dict(zip(names, row))], _INDEX_ARROW)


_INDEX_ARROW = pa.schema([(n, {"int": pa.int32(), "binary": pa.binary(), "long": pa.int64()}[t]) for n, t in (c.split() for c in INDEX_SCHEMA.split(", "))])


def signature_index(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The stored index of ``docs``: blocks of signatures, and word and document counts for weights."""
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return stored(texts.mapInArrow(_index, INDEX_SCHEMA), "signature-index")


@dataclass
class Items:
    """A bounded number of items: their words' hashes, sorted, and for each item the places of its words there."""

    names: list
    words: np.ndarray
    of: list[np.ndarray]
    weights: np.ndarray | None = None
    mean_length: tuple[int, int] = (0, 1)

    @staticmethod
    def read(rows: list[tuple]) -> Items:
        names = list(dict.fromkeys(name for name, _ in rows))
        found = hash_words(pa.array([text for _, text in rows], pa.string()), ALNUM_WORDS)
        words, place = np.unique(found.hashes, return_inverse=True)
        item = np.array([names.index(name) for name, _ in rows], np.int64)[found.owner()]
        return Items(names, words, [np.unique(place[item == i]) for i in range(len(names))])

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``words`` belong to an item, and where they stand in ``self.words``."""
        if not len(self.words):
            return np.zeros(len(words), bool), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return self.words[at] == words, at

    def gain(self, places: np.ndarray | int, lengths: np.ndarray | int) -> np.ndarray:
        """What a word adds to a score per unit of weight, in a text of ``lengths`` words that has it ``places`` times."""
        n_docs, n_words = self.mean_length
        m = 10 + 90 * lengths * n_docs // n_words
        return 1_000_000_000 * places // np.maximum(1000 * places + 8 * m, 1)


def _holder_counter(items: Items):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(items.words), np.int64)
        for batch in batches:
            for words, holders in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                known, at = items.find(np.frombuffer(words, np.uint64))
                total[at[known]] += np.frombuffer(holders, np.int64)[known]
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["word", "holders"])

    return count


def upper_bounds(items: Items, n_slices: int, lengths: np.ndarray, slices: np.ndarray) -> np.ndarray:
    """Per item and document of a block a number that its score doesn't exceed."""
    bounds = np.zeros((len(items.names), len(lengths)), np.int64)
    words = np.concatenate([*items.of, np.empty(0, np.int64)]).astype(np.int64)
    item = np.repeat(np.arange(len(items.of)), [len(w) for w in items.of])
    held = None
    for level, places in enumerate(PLACES):
        at, where = np.unique(words, return_inverse=True)
        found = np.bitwise_and.reduce(slices[signature_bits(items.words[at], level, n_slices)], axis=0)
        found = found[where] if held is None else found[where] & held
        some = found.any(axis=1)
        words, item, held = words[some], item[some], found[some]
        if not len(words) or places > lengths.max():
            break
        # Until the next level speaks for more, a word has fewer places than that, and never more than the text has words.
        most = np.minimum(PLACES[level + 1] - 1 if level + 1 < len(PLACES) else lengths, lengths)
        gain = items.gain(most, lengths) - items.gain(np.minimum(places - 1, lengths), lengths)
        step = max(1, (1 << 22) // len(lengths))
        for a in range(0, len(words), step):
            weighted = np.unpackbits(held[a : a + step], axis=1, count=len(lengths)) * items.weights[words[a : a + step], None]
            first = np.flatnonzero(np.diff(item[a : a + step], prepend=-1))
            bounds[item[a : a + step][first]] += np.add.reduceat(weighted, first, axis=0) * gain
    return bounds


def _blocks(items: Items, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            lengths = np.frombuffer(row["lengths"], np.int64)
            slices = np.frombuffer(row["slices"], np.uint8).reshape(row["n_slices"], -1)
            yield np.frombuffer(row["doc_ids"], np.int64), upper_bounds(items, row["n_slices"], lengths, slices)


def _pairs(item: np.ndarray, doc_id: np.ndarray, bound: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), pa.array(doc_id), pa.array(bound)], ["item", "doc_id", "bound"])


def _best_bounds(items: Items, top: int):
    """Each task's ``top`` documents per item by bound, smaller ids first among equals."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = doc_ids = np.zeros((len(items.names), 0), np.int64)
        for ids, new in _blocks(items, batches):
            first = np.argsort(-new, axis=1, kind="stable")[:, :top]
            bounds = np.concatenate([bounds, np.take_along_axis(new, first, 1)], axis=1)
            doc_ids = np.concatenate([doc_ids, ids[first]], axis=1)
            order = np.lexsort((doc_ids, -bounds), axis=1)[:, :top]
            bounds, doc_ids = np.take_along_axis(bounds, order, 1), np.take_along_axis(doc_ids, order, 1)
        item, at = np.nonzero(bounds)
        yield _pairs(item, doc_ids[item, at], bounds[item, at])

    return find


def _not_excluded(items: Items, bar: np.ndarray, bar_id: np.ndarray):
    """Documents whose bound reaches the bar; at the bar itself, those with an id up to ``bar_id``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, bounds in _blocks(items, batches):
            item, at = np.nonzero((bounds > bar[:, None]) | ((bounds == bar[:, None]) & (bounds > 0) & (ids <= bar_id[:, None])))
            yield _pairs(item, ids[at], bounds[item, at])

    return find


def _scorer(items: Items):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            found = hash_words(part.column("text"), ALNUM_WORDS)
            wanted, ids = part.column("items").to_pylist(), part.column("doc_id").to_pylist()
            rows = []
            for i, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
                known, at = items.find(found.hashes[a:b])
                gains = items.weights * items.gain(np.bincount(at[known], minlength=len(items.words)), int(b - a))
                rows += [(item, ids[i], int(gains[items.of[item]].sum())) for item in wanted[i]]
            columns = zip(*rows) if rows else ((), (), ())
            kinds = (pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["item", "doc_id", "score"])

    return score


def _first(scored: DataFrame, by: str, top: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc(by), "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search(texts: DataFrame, index: DataFrame, items: Items, top: int) -> DataFrame:
    """item (its number), rank, doc_id and score of the best documents for a bounded number of items."""
    totals = index.agg(F.sum("n_docs"), F.sum("n_words")).first()
    items.mean_length = (totals[0] or 0, totals[1] or 1)
    holders = np.zeros(len(items.words), np.int64)
    counts = index.where("n_slices = 0").select("words", "holders").mapInArrow(_holder_counter(items), "word long, holders long")
    for word, n in counts.groupBy("word").agg(F.sum("holders")).collect():
        holders[word] = n
    weight = lambda n: math.floor(1000 * math.log((2 * items.mean_length[0] + 2) / (2 * int(n) + 1)))
    items.weights = np.array([weight(n) for n in holders], np.int64)

    blocks = index.where("n_slices > 0").select("n_slices", "doc_ids", "lengths", "slices")
    pairs = "item int, doc_id long, bound long"

    def exact(candidates: DataFrame) -> DataFrame:
        wanted = stored(candidates.groupBy("doc_id").agg(F.collect_set("item").alias("items")), "search-candidates")
        return texts.join(wanted, "doc_id").mapInArrow(_scorer(items), "item int, doc_id long, score long").where("score > 0")

    best = _first(blocks.mapInArrow(_best_bounds(items, top), pairs), "bound", top)
    bar, bar_id = np.zeros(len(items.names), np.int64), np.full(len(items.names), np.iinfo(np.int64).max)
    for row in _first(exact(best), "score", top).where(F.col("rank") == top).collect():
        bar[row.item], bar_id[row.item] = row.score, row.doc_id
    return _first(exact(blocks.mapInArrow(_not_excluded(items, bar, bar_id), pairs)), "score", top)


def search_texts(
    docs: DataFrame, items: DataFrame, top: int = 10, text: str = "text", doc_id: str = "doc_id", item_text: str = "text", item_id: str = "item_id"
) -> DataFrame:
    """The ``top`` documents for the words of every item: item_id, rank (from 1), doc_id and score.

    Words are runs of ASCII letters, digits and all non-ASCII characters, A-Z as
    a-z.  A word that few documents hold weighs more; further places of a word
    and places in a longer document count less.  Documents without a common word
    aren't returned; of equal scores the smaller doc_id comes first.

    Rows that repeat an item_id are one item with the words of all.  Rows that
    repeat a doc_id are ranked each.  A document without an id is counted, but not
    returned.  Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    queries = items.select(F.col(item_id).alias("item_id"), F.col(item_text).cast("string").alias("text")).distinct()
    queries = stored(queries, "search-items")
    schema = f"item int, item_id {queries.schema['item_id'].dataType.simpleString()}"
    index = signature_index(docs, text, doc_id)
    n_parts = queries.count() // ITEMS_AT_ONCE + 1
    found = []
    for part in range(n_parts):
        rows = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(n_parts)) == part).collect()
        some = Items.read([tuple(r) for r in rows])
        names = spark.createDataFrame(list(enumerate(some.names)), schema)
        best = stored(_search(texts, index, some, top), "search-results")
        found.append(best.join(F.broadcast(names), "item").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten ``documents`` that share most with each ``benchmark`` item."""
    return search_texts(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
