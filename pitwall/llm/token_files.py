"""Token ids as compact files in which single documents can be read.

Documents lie in ascending id order.  A file row is a block of documents: their
ids, the bytes of each one compressed on its own, and an index of where each
begins.  Short documents compress badly alone, so all share one zstandard
dictionary, trained on the id arrays of a few documents; every block names the
dictionary by its hash, and a reader refuses any other.  To read one document,
pick the block by ``first_id`` and ``last_id`` and decompress only its slice.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pitwall.llm.tables import read_table, whole_text
from pitwall.sources.sizing import run_dir

END_ID = 2
LEVEL = 3
BLOCK_DOCUMENTS = 512
BLOCK_BYTES = 4 << 20
CACHED_WORDS = 700_000  # in each of two generations
SIGNS = ".,:;!?#*$%&"  # encoded apart from the letters before them
LATIN = re.compile("[a-zà-öø-ÿß]+").fullmatch

# The dictionary is trained on at most this much text, whatever the size of the corpus.
SAMPLE_DOCUMENTS, SAMPLE_CHARS, DICTIONARY_BYTES = 500, 4000, 64 << 10

BLOCK_SCHEMA = (
    "shard int, start long, first_id long, last_id long, dictionary string, width int,"
    " doc_ids array<long>, n_tokens array<long>, offsets array<long>, data binary"
)
TOKEN_SCHEMA = "shard int, shard_start long, doc_id long, n_tokens long, ids_crc32 long"


class ByteSigns(dict):
    """Characters to the signs that stand for their bytes in a byte-level vocabulary."""

    def __missing__(self, code: int) -> str:
        self[code] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
        return self[code]


class Encoder(dict):
    """Texts to arrays of token ids, each ending with ``end_id``.

    Where a tokenizer drops white space, words are encoded one by one and
    remembered here, which gives the same ids in a fraction of the time.  Words
    of Latin letters alone need no splitting and go straight to the merges.
    """

    def __init__(self, definition: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else "<u4")
        self.end = self.dtype.type(end_id).tobytes()
        self.older: dict[str, bytes] = {}
        alone = self._ids([" ", "\n", "it", SIGNS, "'s", f"it{SIGNS} 's", f"it\n{SIGNS}\n's"])
        self.by_word = alone[0] == alone[1] == b"" and b"".join(alone[2:5]) == alone[5] == alone[6]
        self.merge, self.signs = self.tokenizer.model.tokenize, ByteSigns()
        probes = ["it", "Whole", "Straßenbahn", "élèves", "ÑANDÚ", "øþÿ"]
        special = any(t.content.isalpha() for t in self.tokenizer.get_added_tokens_decoder().values())
        self.merges_latin = self.by_word and not special and [self._merged(p.lower()) for p in probes] == self._ids(probes)

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merged(self, letters: str) -> bytes:
        signs = letters if letters.isascii() else letters.translate(self.signs)
        return array(self.dtype.char, [t.id for t in self.merge(signs)]).tobytes()

    def _word(self, word: str) -> bytes:
        bare = word.rstrip(SIGNS)
        if bare != word and bare[-1:].isalnum():
            return (self.get(bare) or self._word(bare)) + self[word[len(bare) :]]
        if self.merges_latin and LATIN(low := word.lower()):
            return self._merged(low)
        return self._ids([word])[0]

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self.older.get(word) or self._word(word)
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return [x + self.end for x in self._ids(texts)]
        if len(self) > CACHED_WORDS:
            self.older = dict(self)  # words that occur again move back from here
            self.clear()
        return [b"".join(map(self.__getitem__, t.replace("\n", " ").split(" "))) + self.end for t in texts]


def train_dictionary(samples: list[bytes]) -> bytes:
    """A shared dictionary; with too few samples to train one, the samples themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=1000, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


_loaded: dict[tuple[int, int], Encoder] = {}


def _packer(shared, end_id: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, dictionary = shared.value
        key = (hash(definition), end_id)  # a worker that runs several tasks keeps its words
        if key not in _loaded:
            _loaded[key] = Encoder(definition, end_id)
        encoder = _loaded[key]
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
        name, shard, start = hashlib.sha256(dictionary).hexdigest(), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in _blocks(batch):
                arrays = encoder.encode(part.column(1).to_pylist())
                counts = [len(a) // encoder.dtype.itemsize for a in arrays]
                frames = [compressor.compress(a) for a in arrays]
                ids = part.column(0).to_pylist()
                named = [i for i in ids if i is not None] or [None]
                row = {
                    "shard": shard, "start": start, "first_id": named[0], "last_id": named[-1], "dictionary": name,
                    "width": encoder.dtype.itemsize, "doc_ids": ids, "n_tokens": counts,
                    "offsets": np.cumsum([0, *map(len, frames)]).tolist(), "data": b"".join(frames),
                }
                start += sum(counts)
                yield pa.RecordBatch.from_pylist([row], BLOCK_ARROW)

    return pack


_longs = pa.list_(pa.int64())
BLOCK_ARROW = pa.schema([
    ("shard", pa.int32()), ("start", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("dictionary", pa.string()),
    ("width", pa.int32()), ("doc_ids", _longs), ("n_tokens", _longs), ("offsets", _longs), ("data", pa.binary()),
])


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of at most BLOCK_DOCUMENTS documents and, beyond one document, BLOCK_BYTES of text."""
    at = 0
    while at < len(batch):
        n = BLOCK_DOCUMENTS
        while n > 1 and batch.column(1).slice(at, n).nbytes > BLOCK_BYTES:
            n //= 2
        yield batch.slice(at, n)
        at += n


def write_tokens(
    docs: DataFrame, out: str, tokenizer_path: str | None = None, end_id: int = END_ID, text: str = "text", doc_id: str = "doc_id"
) -> None:
    """Encode all documents and write them to the new folder ``out`` in ascending id order.

    Null texts count as empty and hold only ``end_id``.  Rows without an id come
    first; rows that share an id lie together, in the order of their texts.
    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), whole_text(text).alias("text"))
    # The smallest hashed ids come first, alone, so that partitions send numbers to the driver and not texts.
    order = F.xxhash64("doc_id", F.substring("text", 1, 64))
    last = texts.where("text <> ''").select(order.alias("order")).orderBy("order").limit(SAMPLE_DOCUMENTS).agg(F.max("order")).first()[0]
    few = texts.where((F.col("text") != "") & (order <= F.lit(last))).select(F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    few = few.limit(2 * SAMPLE_DOCUMENTS).collect()  # repeated rows share an order
    dictionary = train_dictionary(Encoder(definition, end_id).encode([r.text for r in few]) or [b"\0" * 8])
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, dictionary)], "dictionary string, content binary").coalesce(1).write.parquet(f"{out}/dictionary")
    shared = spark.sparkContext.broadcast((definition, dictionary))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_packer(shared, end_id), BLOCK_SCHEMA).write.parquet(f"{out}/blocks")


def unpack_block(row: dict, dictionary: bytes) -> list[np.ndarray]:
    """The token ids of every document of a block."""
    if hashlib.sha256(dictionary).hexdigest() != row["dictionary"]:
        raise ValueError("these tokens were compressed with another dictionary")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    offsets, data, dtype = row["offsets"], row["data"], f"<u{row['width']}"
    return [np.frombuffer(reader.decompress(data[a:b]), dtype).astype("<u4") for a, b in zip(offsets[:-1], offsets[1:])]


def _digester(dictionary):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                tokens = unpack_block(row, dictionary.value)
                counts = np.array([len(t) for t in tokens])
                starts = row["start"] + np.cumsum(counts) - counts
                columns = [[row["shard"]] * len(tokens), starts, row["doc_ids"], counts, [zlib.crc32(t.tobytes()) for t in tokens]]
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
                names = ["shard", "shard_start", "doc_id", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return digest


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read every document back: doc_id, start (ids before it in the corpus), n_tokens, ids_crc32."""
    dictionary = spark.sparkContext.broadcast(spark.read.parquet(f"{path}/dictionary").first().content)
    blocks = spark.read.parquet(f"{path}/blocks")
    found = blocks.mapInArrow(_digester(dictionary), TOKEN_SCHEMA)
    # One row per shard (a partition of the write), so the running total is over a short table.
    totals = blocks.groupBy("shard").agg(F.sum(F.expr("aggregate(n_tokens, 0L, (a, n) -> a + n)")).alias("n"))
    before = totals.agg(F.array_sort(F.collect_list(F.struct("shard", "n"))).alias("all"))
    earlier = lambda x: F.aggregate(F.filter("all", lambda y: y["shard"] < x["shard"]), F.lit(0).cast("long"), lambda a, y: a + y["n"])
    starts = before.select(F.explode(F.transform("all", lambda x: F.struct(x["shard"].alias("shard"), earlier(x).alias("before")))).alias("s"))
    return found.join(starts.select("s.*"), "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` written as token files and read back."""
    out = run_dir(spark, "token-files")
    write_tokens(read_table(spark, root, "documents"), out)
    return token_index(spark, out)
