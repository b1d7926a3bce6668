"""SentencePiece encoding, with the N best segmentations of every text beside it.

A text's pieces are those of the model's own ``encode``.  A merge model finds
them by its merges and has no probabilities, so the N best segmentations are
ranked by scores estimated from its merge order, and the first of them can
differ from the encoding.

The possible pieces of a text form a lattice.  A forward pass (Viterbi) finds
the best score of reaching every position; a search from the end of the text
back to its start then uses these scores as its estimate.  The estimate is
exact, so the search (A*) touches only nodes of segmentations that it returns.

No piece spans two words, nor letters and other signs (checked against the
vocabulary), so the lattice falls apart into short chunks.  Each distinct chunk
is encoded and searched once, and a text's pieces and best segmentations combine
those of its chunks.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from pitwall.llm.batches import portions
from pitwall.llm.tables import read_table, whole_text

N_BEST = 3
CACHED_CHUNKS = 600_000
PORTION_BYTES = 1 << 20  # of text, segmented at once
UNIT = 1_000_000
IMPOSSIBLE = -(10**18)

# Finest first: the first pattern that cuts no piece of the vocabulary is used.
LETTER, OTHER = r"[^\W\d_²³¹]", r"(?:[\W\d_²³¹](?<!▁))"
CHUNKS = (f"▁*{LETTER}+|▁*{OTHER}+|▁+", r"▁*[^▁]+|▁+", r"(?s).+")

SCHEMA = (
    "doc_id long, n_pieces long, restored boolean, pieces array<int>, score double, best array<int>,"
    " others array<struct<score: double, changes: array<struct<at: int, n: int, pieces: array<int>>>>>"
)
CHANGE = pa.struct([("at", pa.int32()), ("n", pa.int32()), ("pieces", pa.list_(pa.int32()))])
OTHERS = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(CHANGE))]))


class PieceLists:
    """Lists of pieces, one after the other in one array."""

    def __init__(self, ids: np.ndarray | None = None, bounds: np.ndarray | None = None):
        self.ids = np.empty(0, np.int32) if ids is None else ids
        self.bounds = np.zeros(1, np.int64) if bounds is None else bounds

    def add(self, lists: Sequence[Sequence[int]]) -> None:
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(lists), np.int32)])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum([len(x) for x in lists])])

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of these lists in a row, and where each list begins; last, where all end."""
        begin = self.bounds[rows]
        sizes = self.bounds[rows + 1] - begin
        starts = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.arange(starts[-1]) + np.repeat(begin - starts[:-1], sizes)], starts

    def part(self, rows: np.ndarray) -> PieceLists:
        return PieceLists(*self.take(rows))


class Segmented(NamedTuple):
    """Several texts, with the pieces of all of them in a row and the bounds of each text's."""

    own: np.ndarray
    own_bounds: np.ndarray
    restored: np.ndarray
    scores: np.ndarray
    best: np.ndarray
    best_bounds: np.ndarray
    others: list[list[tuple[int, list]]]


class Starts(dict):
    """The pieces as a tree by character: what may follow, then ids and score of the piece that ends here.

    Every first character has ids: one outside the vocabulary gets those of its
    bytes, or of the unknown piece, when it is first met.
    """

    def __init__(self, pieces: dict[str, tuple[tuple[int, ...], int]], spell: Callable[[str], tuple[tuple[int, ...], int]]):
        self.spell = spell
        for piece in sorted(pieces):  # what a piece begins with comes before it
            kids = self
            for c in piece[:-1]:
                kids = (kids[c] if kids is self else kids.setdefault(c, ({}, None, 0)))[0]
            kids[piece[-1]] = ({}, *pieces[piece])

    def __missing__(self, sign: str) -> tuple[dict, tuple[int, ...], int]:
        self[sign] = ({}, *self.spell(sign))
        return self[sign]


def without_prefix(model: bytes) -> bytes:
    """The same model for text that is normalised already: it adds and removes no white space."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.normalizer_spec.add_dummy_prefix = proto.normalizer_spec.remove_extra_whitespaces = False
    return proto.SerializeToString()


class Segmenter:
    """A SentencePiece model's own encoding, and the N best segmentations under its pieces and scores."""

    def __init__(self, model: bytes, n: int = N_BEST, most_chunks: int = CACHED_CHUNKS):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.encode_chunks = sentencepiece.SentencePieceProcessor(model_proto=without_prefix(model)).encode
        self.prefix = int(sentencepiece_model_pb2.ModelProto.FromString(model).normalizer_spec.add_dummy_prefix)
        self.n, self.most_chunks = n, most_chunks
        p = self.processor
        ids = [i for i in range(p.get_piece_size()) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))]
        scores = {i: p.get_score(i) for i in ids}
        if min(scores.values()) < -1000:
            # Merge ranks instead of log-probabilities: by Zipf's law the piece of rank r has a share like 1 / r.
            whole = math.log(sum(1 / (2 - s) for s in scores.values()))
            scores = {i: -math.log(2 - s) - whole for i, s in scores.items()}
        # Whole numbers, so that equally good ways are exact ties.
        scores = {i: round(s * UNIT) for i, s in scores.items()}
        self.unseen = min(scores.values()) - UNIT
        self.pieces = {p.id_to_piece(i): ((i,), score) for i, score in scores.items()}
        self.starts = Starts(self.pieces, self._spelled)
        self.cut = next(c for c in map(re.compile, CHUNKS) if all(len(c.findall(x)) == 1 for x in self.pieces)).findall
        # Known chunks and their rows in the arrays and lists after them.
        self.known: dict[str, int] = {}
        self.scores, self.losses, self.uses = (np.empty(0, np.int64) for _ in range(3))
        self.found, self.own = PieceLists(), PieceLists()
        self.others: dict[str, list[tuple[int, tuple[int, ...]]]] = {}

    def _spelled(self, sign: str) -> tuple[tuple[int, ...], int]:
        """A sign outside the vocabulary as byte pieces, or as the unknown piece."""
        ids = tuple(self.processor.piece_to_id(f"<0x{b:02X}>") for b in sign.encode())
        unknown = self.processor.unk_id()
        ids = (unknown,) if unknown in ids else ids
        return ids, self.unseen * len(ids)

    def lattice(self, chunk: str) -> list[list[tuple[int, tuple[int, ...], int]]]:
        """For each position the pieces that end there: where they start, ids and score."""
        into: list[list] = [[] for _ in range(len(chunk) + 1)]
        for i in range(len(chunk)):
            node, j = self.starts[chunk[i]], i + 1
            while node:
                if node[1]:
                    into[j].append((i, *node[1:]))
                node, j = node[0].get(chunk[j]) if j < len(chunk) else None, j + 1
        return into

    def forward(self, chunk: str) -> tuple[list[int], list[int], list]:
        """Viterbi: for each position the best and second best score of reaching it, and the last piece before it."""
        size, starts = len(chunk), self.starts
        best, second, last = [0] + [IMPOSSIBLE] * size, [IMPOSSIBLE] * (size + 1), [None] * (size + 1)
        for i in range(size):
            here, behind = best[i], second[i]
            kids, ids, score = starts[chunk[i]]
            j = i + 1
            while True:
                if ids:
                    total = here + score
                    top = best[j]
                    if total > top:
                        other = behind + score
                        second[j] = top if top > other else other
                        best[j] = total
                        last[j] = i, ids
                    elif total > second[j]:
                        second[j] = total
                if j == size or chunk[j] not in kids:
                    break
                kids, ids, score = kids[chunk[j]]
                j += 1
        return best, second, last

    def best(self, chunk: str) -> tuple[int, tuple[int, ...], int]:
        """Score and pieces of the best segmentation, and what the second best loses."""
        best, second, last = self.forward(chunk)
        ids, at = [], len(chunk)
        while at:
            at, piece = last[at]
            ids.append(piece)
        return best[-1], tuple(i for piece in reversed(ids) for i in piece), best[-1] - second[-1]

    def search(self, chunk: str) -> list[tuple[int, tuple[int, ...]]]:
        """The ``n`` best segmentations of a chunk, best first, as score and pieces."""
        into = self.lattice(chunk)
        best = self.forward(chunk)[0]
        found, order = [], 0
        # Among ties the place nearest to the start goes first, or all of them would be walked.
        heap = [(-best[-1], len(chunk), 0, 0, None)]
        while heap and len(found) < self.n:
            total, at, _, behind, path = heapq.heappop(heap)
            if at == 0:
                ids = []
                while path:
                    ids.extend(path[0])
                    path = path[1]
                found.append((-total, tuple(ids)))
                continue
            for start, ids, score in into[at]:
                order += 1
                heapq.heappush(heap, (-(behind + score + best[start]), start, order, behind + score, (ids, path)))
        return found

    def learn(self, chunks: Iterable[str]) -> None:
        """Put new chunks into the table of known ones."""
        new = list(chunks)
        if not new:
            return
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        scores, found, losses = zip(*map(self.best, new))
        self.scores = np.concatenate([self.scores, np.array(scores, np.int64)])
        self.losses = np.concatenate([self.losses, np.array(losses, np.int64)])
        self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])
        self.found.add(found)
        self.own.add(self.encode_chunks(new, num_threads=1))

    def forget(self) -> None:
        """Keep the half of a full table that was used most; older uses count for less."""
        keep = np.sort(np.argsort(-self.uses, kind="stable")[: self.most_chunks // 2])
        chunks = list(self.known)
        self.known = {chunks[k]: i for i, k in enumerate(keep.tolist())}
        self.scores, self.losses, self.uses = self.scores[keep], self.losses[keep], self.uses[keep] // 2
        self.found, self.own = self.found.part(keep), self.own.part(keep)
        self.others.clear()

    def segment_all(self, texts: list[str]) -> Segmented:
        """The model's own pieces of every text, and its best segmentations."""
        if len(self.known) > self.most_chunks:
            self.forget()
        normal = [self.processor.normalize(t) for t in texts]
        cut = [self.cut(t) for t in normal]
        chunks = list(chain.from_iterable(cut))
        self.learn(set(chunks).difference(self.known))
        rows = np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks))
        self.uses += np.bincount(rows, minlength=len(self.uses))
        bounds = np.cumsum([0, *map(len, cut)])
        own, own_starts = self.own.take(rows)
        best, starts = self.found.take(rows)
        totals = np.concatenate([[0], np.cumsum(self.scores[rows])])[bounds]
        unknown = np.concatenate([[0], np.cumsum(own == self.processor.unk_id())])[own_starts[bounds]]
        # Known pieces spell the normalised text.
        restored = [n.replace("▁", " ")[self.prefix :] == t for n, t in zip(normal, texts)] & (np.diff(unknown) == 0)
        others = [self.changes(chunks, rows, starts, a, b) for a, b in pairwise(bounds.tolist())]
        return Segmented(own, own_starts[bounds], restored, np.diff(totals), best, starts[bounds], others)

    def changes(self, chunks: list[str], rows: np.ndarray, starts: np.ndarray, begin: int, end: int) -> list[tuple[int, list]]:
        """The next best segmentations of the text that has the chunks from ``begin`` to ``end``.

        Each is what it loses against the best, and its changes to that.
        """
        # Only the chunks that lose least by their second way can be in the n best.
        losses = self.losses[rows[begin:end]]
        mixes = [(0, [])]
        for _ in range(min(self.n - 1, len(losses))):
            k = int(losses.argmin())
            losses[k] = -IMPOSSIBLE * 2
            chunk, at, size = chunks[begin + k], int(starts[begin + k] - starts[begin]), int(starts[begin + k + 1] - starts[begin + k])
            (top, _), *ways = self.others.get(chunk) or self.others.setdefault(chunk, self.search(chunk))
            more = [(lost + top - s, [*c, (at, size, way)]) for lost, c in mixes for s, way in ways]
            mixes = heapq.nsmallest(self.n, [*mixes, *more], key=lambda m: m[0])
        return [(lost, sorted(changes)) for lost, changes in mixes[1:]]

    def encode(self, text: str) -> list[int]:
        """The pieces that the model itself gives the text."""
        return self.segment_all([text]).own.tolist()

    def segment(self, text: str) -> list[tuple[float, list]]:
        """The best segmentation (score, pieces), then others as (score, changes to the best).

        A change replaces the ``n`` pieces from place ``at`` by others.
        """
        s = self.segment_all([text])
        total = int(s.scores[0])
        return [(total / UNIT, s.best.tolist()), *(((total - lost) / UNIT, changes) for lost, changes in s.others[0])]


def apply_changes(pieces: list[int], changes: list[tuple[int, int, tuple[int, ...]]]) -> list[int]:
    """Another segmentation, from the best one and its changes."""
    out, last = [], 0
    for at, n, new in changes:
        out += [*pieces[last:at], *new]
        last = at + n
    return out + list(pieces[last:])


_loaded: dict[tuple[int, int, int], Segmenter] = {}


def _encoder(model, n: int, most_chunks: int = CACHED_CHUNKS):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (hash(model.value), n, most_chunks)  # a worker that runs several tasks keeps its chunks
        segmenter = _loaded.get(key) or _loaded.setdefault(key, Segmenter(model.value, n, most_chunks))
        lists = lambda bounds, ids: pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
        for part in portions(batches, most=PORTION_BYTES):
            s = segmenter.segment_all(part.column(1).to_pylist())
            others = [
                [{"score": (total - lost) / UNIT, "changes": [{"at": a, "n": n, "pieces": p} for a, n, p in c]} for lost, c in ways]
                for total, ways in zip(s.scores.tolist(), s.others)
            ]
            columns = [
                part.column(0), pa.array(np.diff(s.own_bounds), pa.int64()), pa.array(s.restored, pa.bool_()), lists(s.own_bounds, s.own),
                pa.array(s.scores / UNIT, pa.float64()), lists(s.best_bounds, s.best), pa.array(others, OTHERS),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_pieces", "restored", "pieces", "score", "best", "others"])

    return encode


def _shared_model(df: DataFrame, path: str | None):
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    n: int = N_BEST,
    text: str = "text",
    doc_id: str = "doc_id",
    most_chunks: int = CACHED_CHUNKS,
) -> DataFrame:
    """Encode every text; one row per input row.

    Returns doc_id, n_pieces, ``restored`` (whether decoding the pieces gives
    the text back) and pieces, which are those of the model's own encoding.
    Beside them stand the ``n`` best segmentations by score: score and pieces
    (``best``) of the first, and ``others`` as changes to it (see
    ``apply_changes``).  Null texts count as empty and have no pieces.
    ``model_path`` defaults to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
    A worker remembers up to ``most_chunks`` chunks; fewer take less memory and
    more time, with the same result.
    """
    model = _shared_model(docs, model_path)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), whole_text(text).alias("text"))
    return texts.mapInArrow(_encoder(model, n, most_chunks), SCHEMA)


def _decoder(model):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            texts = processor.decode([ids or [] for ids in batch.column(1).to_pylist()]) if len(batch) else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return decode


def decode_pieces(df: DataFrame, model_path: str | None = None, pieces: str = "pieces", doc_id: str = "doc_id") -> DataFrame:
    """The texts (doc_id, text) of stored pieces, one row per input row; null pieces give an empty text."""
    rows = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(pieces).cast("array<int>").alias("pieces"))
    return rows.mapInArrow(_decoder(_shared_model(df, model_path)), "doc_id long, text string")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The three best segmentations of all ``documents``."""
    return encode_pieces(read_table(spark, root, "documents"))
