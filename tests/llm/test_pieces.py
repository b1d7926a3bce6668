"""Encoding against the model's own, N best segmentations against listing all of them; decoding gives texts back."""

import os

import pytest

from pitwall.llm.pieces import UNIT, Segmenter, apply_changes, decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def segmenter():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return Segmenter(f.read(), n=4)


def every_way(segmenter, text):
    """All segmentations of a short normalised text, by plain recursion."""
    if not text:
        return [(0.0, [])]
    ways = []
    for k in range(1, len(text) + 1):
        entry = segmenter.pieces.get(text[:k])
        if entry:
            ways += [(entry[1] / UNIT + s, [*entry[0], *ids]) for s, ids in every_way(segmenter, text[k:])]
    return ways


@pytest.mark.parametrize("text", ["the cat", "a, b!", "under", "x  y", "12.5 ab", "no one"])
def test_best_of_all_segmentations(segmenter, text):
    expected = sorted((-s, ids) for s, ids in every_way(segmenter, segmenter.processor.normalize(text)))[:4]
    (score, best), *others = segmenter.segment(text)
    found = [(score, best), *((s, apply_changes(best, c)) for s, c in others)]
    assert [s for s, _ in found] == pytest.approx([-s for s, _ in expected])
    assert len({tuple(ids) for _, ids in found}) == len(found)
    assert {segmenter.processor.decode(list(ids)) for _, ids in found} == {text}


def test_pieces_are_the_models_own(spark, segmenter, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    # Made-up texts with signs outside the vocabulary and odd white space.
    odd = [(-1, "der, are  ▁ the\n\n x²³ "), (-2, "\x00é\t日本 🂡"), (-3, "ab" * 3000)]
    docs = docs.union(spark.createDataFrame(odd, docs.schema))
    own = {r.doc_id: segmenter.processor.encode(r.text or "") for r in docs.collect()}
    assert {r.doc_id: r.pieces for r in encode_pieces(docs).collect()} == own
    assert all(segmenter.encode(t) == own[i] for i, t in odd)


@pytest.mark.parametrize("word", ["der", "are"])
def test_common_words_stay_whole(segmenter, word):
    assert segmenter.segment(word)[0][1] == [segmenter.processor.piece_to_id("▁" + word)]


def test_whole_texts_come_back(spark):
    # Made-up texts with signs outside the vocabulary, odd white space and one very long word.
    texts = ["Hello world,\n\nnew  line ", "", None, "\x00é\t日本 🂡", "ab" * 30000, "word " * 20000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "a", 1), (0, texts[0], 2)], "doc_id long, text string, score int")
    rows = encode_pieces(docs).collect()
    assert len(rows) == len(texts) + 2 and all(r.restored for r in rows)
    assert {r.doc_id: r.n_pieces for r in rows}[1] == 0 == {r.doc_id: r.n_pieces for r in rows}[2]
    assert encode_pieces(docs.limit(0)).count() == 0
    for column in ("pieces", "best"):
        decoded = decode_pieces(encode_pieces(docs), pieces=column).collect()
        assert sorted(map(tuple, decoded), key=str) == sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=str)


def test_a_full_table_forgets_rare_chunks_only(segmenter):
    texts = [f"the word{i} of x{i * 7}" for i in range(60)]
    expected = [segmenter.segment(t) for t in texts]
    small = Segmenter(segmenter.processor.serialized_model_proto(), n=4, most_chunks=20)
    assert [small.segment(t) for t in texts] == expected
    assert len(small.known) < 30 and "▁the" in small.known


def test_restored_means_that_decoding_gives_the_text(segmenter):
    # Made-up texts with odd white space, the model's own sign for it, and signs outside the vocabulary.
    texts = ["", " ", " a", "  a  ", "▁", "a▁b", "a\r\nb ", "ﬁ ①", "\x00", "日本 🂡"]
    assert segmenter.segment_all(texts).restored.tolist() == [segmenter.processor.decode(segmenter.encode(t)) == t for t in texts]
