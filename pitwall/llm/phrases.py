"""Phrases whose words stand together more often than their parts explain.

Every word opens one window of up to ``longest`` words, padded where its piece
of text ends.  Only these windows are counted.  A ROLLUP over their word columns
adds them up to the counts of all shorter phrases, since each occurrence of a
phrase is the beginning of exactly one window.

Most windows of natural text are too rare to matter, so before that each is cut
behind its last words that can belong to a frequent phrase.  A first pass counts
hashed phrases for it and leaves one bitmap of fixed size.  Hashes that share a
bit only leave a window longer than needed: all counts that are used stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm import batches as sizes
from pitwall.llm.batches import portions
from pitwall.llm.tables import read_table, stored
from pitwall.llm.words import BASE, byte_table, hash_words, mix, text_bytes

BLANKS, PIECE_ENDS = b" \t", b".,;:!?\n\x0b\x0c\r"
FILTER_BITS = 27
PENDING = 6_000_000
SCORE = "(1000000 * cast(a as decimal(38,0)) * a) div (cast(l as decimal(38,0)) * r)"

_WORDS = byte_table(BLANKS + PIECE_ENDS)
_IS_WORD = _WORDS != 0
_LOWER = np.where(_IS_WORD, _WORDS - np.uint64(1), 0).astype(np.uint8)
_ENDS_PIECE = np.isin(np.arange(256), list(PIECE_ENDS))


class Windows:
    """All words of some texts, and a hash for every phrase of up to ``longest`` words in one piece."""

    def __init__(self, langs: pa.Array, texts: pa.Array, longest: int):
        found = hash_words(texts, _WORDS)
        self.langs, self.owner = langs, found.owner()
        lang_hash = mix(np.array([xxhash.xxh64_intdigest(x) for x in langs.dictionary.to_pylist()], np.uint64) + BASE)
        data, offsets = text_bytes(texts)
        piece = np.cumsum(_ENDS_PIECE[data], dtype=np.int32)
        self.starts = self._starts(data, offsets)
        piece = piece[self.starts] + self.owner
        self.hashes = [mix(found.hashes ^ lang_hash[langs.indices.to_numpy()[self.owner]])]
        self.inside = [np.ones(len(piece), bool)]
        for k in range(1, longest):
            last = np.append(found.hashes[k:], np.zeros(min(k, len(piece)), np.uint64))
            self.hashes.append(mix(self.hashes[-1] * BASE + last))
            self.inside.append(np.append(piece[k:] == piece[:-k], np.zeros(min(k, len(piece)), bool)))
        self.data = data

    @staticmethod
    def _starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        word = _IS_WORD[data]
        first = word.copy()
        first[1:] &= ~word[:-1]
        bounds = offsets[:-1][offsets[:-1] < len(data)]
        first[bounds] = word[bounds]
        return np.flatnonzero(first)

    def words(self) -> pa.Array:
        """The words, A-Z as a-z."""
        word = _IS_WORD[self.data]
        letters = np.cumsum(word, dtype=np.int64)
        ends = np.append(letters[self.starts] - 1, letters[-1] if len(letters) else 0)
        return pa.LargeStringArray.from_buffers(len(self.starts), pa.py_buffer(ends), pa.py_buffer(_LOWER[self.data[word]])).cast(pa.string())


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smaller ones than elsewhere, since every word of a text takes several numbers for each phrase length."""
    return portions(batches, most=sizes.PORTION_BYTES // 4)


def _phrase_counter(longest: int, least: int, block_bits: int):
    """Counts of hashed phrases, up to ``least``, cut into blocks by their first bits."""

    def pack(hashes: list[np.ndarray]) -> pa.RecordBatch:
        seen = np.concatenate(hashes)
        hashes.clear()
        seen.sort()
        edges = np.searchsorted(seen, np.arange((1 << block_bits) + 1, dtype=np.uint64) << np.uint64(32))
        blocks, rest, counts = np.flatnonzero(np.diff(edges)), [], []
        for block in blocks:
            found, n = np.unique(seen[edges[block] : edges[block + 1]], return_counts=True)
            rest.append(found.astype(np.uint32).tobytes())
            counts.append(np.minimum(n, least).astype(np.uint8).tobytes())
        columns = [pa.array(blocks), pa.array(rest, pa.binary()), pa.array(counts, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["block", "rest", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for part in _portions(batches):
            found = Windows(part.column("lang").dictionary_encode(), part.column("text"), longest)
            for hashes, inside in zip(found.hashes, found.inside):
                waiting.append(hashes[inside] >> np.uint64(32 - block_bits))
                n += len(waiting[-1])
            if n > PENDING:
                yield pack(waiting)
                waiting, n = [], 0
        if n:
            yield pack(waiting)

    return count


def squeeze(rest: bytes, counts: bytes) -> tuple[bytes, bytes, bytes]:
    """Sorted 32-bit numbers as steps from one to the next, whose upper halves are small and compress well, as do counts."""
    steps = np.diff(np.frombuffer(rest, np.uint32), prepend=np.uint32(0))
    upper = (steps >> np.uint32(16)).astype(np.uint16).view(np.uint8).reshape(-1, 2).T
    return steps.astype(np.uint16).tobytes(), pa.compress(upper.tobytes(), "zstd", asbytes=True), pa.compress(counts, "zstd", asbytes=True)


def unsqueeze(lower: bytes, upper: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps = np.frombuffer(lower, np.uint16).astype(np.uint32)
    above = np.frombuffer(pa.decompress(upper, 2 * len(steps), "zstd", asbytes=True), np.uint8).reshape(2, -1)
    steps += (above[0].astype(np.uint32) << np.uint32(16)) + (above[1].astype(np.uint32) << np.uint32(24))
    return np.cumsum(steps, dtype=np.uint32), np.frombuffer(pa.decompress(counts, len(steps), "zstd", asbytes=True), np.uint8)


def _squeezed(count):
    """What ``count`` returns, made small for the shuffle."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in count(batches):
            small = zip(*(squeeze(r.as_py(), c.as_py()) for r, c in zip(batch.column("rest"), batch.column("counts"))))
            columns = [batch.column("block"), *(pa.array(x, pa.binary()) for x in small)]
            yield pa.RecordBatch.from_arrays(columns, ["block", "lower", "upper", "counts"])

    return read


def _frequent_bits(least: int, slice_bits: int):
    def find(group: pd.DataFrame) -> pd.DataFrame:
        rest, counts = map(np.concatenate, zip(*map(unsqueeze, group["lower"], group["upper"], group["counts"])))
        order = np.argsort(rest, kind="stable")
        rest = rest[order]
        first = np.flatnonzero(np.diff(rest, prepend=~rest[:1]))
        total = np.add.reduceat(counts[order], first, dtype=np.int64)
        bits = np.zeros(1 << slice_bits, bool)
        bits[rest[first[total >= least]] >> np.uint32(32 - slice_bits)] = True
        return pd.DataFrame({"block": group["block"].iloc[:1], "bits": [np.packbits(bits).tobytes()]})

    return find


def frequent_phrase_bits(texts: DataFrame, longest: int, least: int, filter_bits: int = FILTER_BITS) -> np.ndarray:
    """A bitmap of ``2 ** filter_bits`` bits, set for every phrase that occurs ``least`` times or more."""
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_bits = min(partitions.bit_length() + 2, filter_bits - 3)
    counts = texts.mapInArrow(_squeezed(_phrase_counter(longest, least, block_bits)), "block long, lower binary, upper binary, counts binary")
    slices = counts.groupBy("block").applyInPandas(_frequent_bits(least, filter_bits - block_bits), "block long, bits binary")
    size = 1 << filter_bits - block_bits - 3
    bits = np.zeros(1 << filter_bits - 3, np.uint8)
    for row in slices.toLocalIterator():
        bits[row.block * size : (row.block + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return bits


def _window_reader(longest: int, bits, filter_bits: int):
    """Every word's window, cut behind its last frequent phrase, with its number of places.

    Its words are joined by a space: one string takes less of the shuffle than several.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _portions(batches):
            langs = part.column("lang").dictionary_encode()
            found = Windows(langs, part.column("text"), longest)
            length, key = np.zeros(len(found.starts), np.int8), langs.indices.to_numpy()[found.owner].astype(np.uint64)
            for k in range(longest):
                at = found.hashes[k] >> np.uint64(64 - filter_bits)
                frequent = bits.value[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8)) & 1
                more = (length == k) & found.inside[k] & (frequent == 1)
                length[more] += 1
                key[more] = found.hashes[k][more]
            _, at, n = np.unique(key, return_index=True, return_counts=True)
            words, length = found.words(), length[at]
            place = lambda k: pa.array(np.where(length > k, at + k, 0), mask=length <= k)
            window = pc.binary_join_element_wise(*(words.take(place(k)) for k in range(longest)), " ", null_handling="replace")
            columns = [langs.dictionary.take(langs.indices.take(pa.array(found.owner[at]))), window, pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "window", "n"])

    return read


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, text: str = "text", lang: str = "lang", filter_bits: int = FILTER_BITS) -> DataFrame:
    """Exact counts per language: lang, n_words, w1 .. and n.

    A row with ``n_words`` 0 counts all words; the others are phrases that occur
    ``least`` times or more.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text"))
    bits = texts.sparkSession.sparkContext.broadcast(frequent_phrase_bits(texts, longest, least, filter_bits))
    words = [f"w{k + 1}" for k in range(longest)]
    windows = texts.mapInArrow(_window_reader(longest, bits, filter_bits), "lang string, window string, n long")
    windows = windows.groupBy("lang", "window").agg(F.sum("n").alias("n"))
    # Padding gives empty words.
    word = lambda k: F.nullif(F.get(F.split("window", " "), F.lit(k)), F.lit(""))
    windows = stored(windows.select("lang", *(word(k).alias(w) for k, w in enumerate(words)), "n"), "phrase-windows")
    sums = windows.rollup("lang", *words).agg(F.sum("n").alias("n"), F.grouping_id().alias("rolled"))
    # Of the columns that were not rolled up, the last is a word, not padding.
    n_words = F.lit(longest) - F.length(F.replace(F.bin("rolled"), F.lit("0"), F.lit("")))
    last = F.when(F.col("n_words") == 0, F.lit("")).otherwise(F.get(F.array(*words), F.col("n_words") - 1))
    sums = sums.withColumn("n_words", n_words).where((F.col("n_words") >= 0) & last.isNotNull())
    return sums.where((F.col("n_words") == 0) | (F.col("n") >= least)).select("lang", "n_words", *words, "n")


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, covered: int = 50, text: str = "text", lang: str = "lang",
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of every language, most strongly bound first.

    Words are what stands between blanks in a piece of text, pieces what stands
    between punctuation or line ends, A-Z as a-z.  A phrase found ``a`` times is
    cut into two parts found ``l`` and ``r`` times; its score is a million times
    ``a * a / (l * r)``, rounded down, for its weakest cut, the first of equal
    ones.  Phrases inside a longer one that has ``covered`` percent of their
    places or more are left out.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score.
    Texts without a language form the language ``und``.  Null and empty texts have no
    words; repeated rows count each.  Other columns are not read.
    """
    words = [f"w{k + 1}" for k in range(longest)]
    counts = stored(phrase_counts(docs, longest, least, text, lang, filter_bits), "phrase-counts")
    part = lambda a, b: F.concat_ws(" ", *words[a:b])
    phrases = stored(counts.where("n_words > 0").select("lang", "n_words", *words, part(0, longest).alias("phrase"), "n"), "phrases")
    candidates = phrases.where("n_words > 1").withColumnRenamed("n", "a")

    cuts = F.array(*[F.struct(F.lit(k).alias("k"), part(0, k).alias("first"), part(k, longest).alias("rest")) for k in range(1, longest)])
    halves = candidates.select("lang", "phrase", "a", F.explode(F.filter(cuts, lambda c: c["k"] < F.col("n_words"))).alias("cut")).select("lang", "phrase", "a", "cut.*")
    count_of = lambda column, n: phrases.select("lang", F.col("phrase").alias(column), F.col("n").alias(n))
    halves = halves.join(count_of("first", "l"), ["lang", "first"]).join(count_of("rest", "r"), ["lang", "rest"])
    scored = halves.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr(SCORE).alias("score"), "k", "l", "r")).alias("cut"))

    inner = [(a, b) for a in range(longest) for b in range(a + 2, longest + 1) if b - a < longest]
    inner = F.array(*[F.when((F.col("n_words") >= b) & (F.col("n_words") > b - a), part(a, b)) for a, b in inner])
    longer = candidates.select("lang", F.explode(F.filter(inner, lambda p: p.isNotNull())).alias("phrase"), F.col("a").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))
    left = scored.join(longer, ["lang", "phrase"], "left").where(free).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    n = counts.where("n_words = 0").select("lang", "n")
    return best.join(n, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of all ``documents``, per language."""
    return collocations(read_table(spark, root, "documents"))
