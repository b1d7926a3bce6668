"""Token files: an exact round trip against encoding whole texts directly."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitwall.llm.token_files import token_index, unpack_block, write_tokens

# Made-up texts: apostrophes, special-token strings, odd white space, nulls, a very long one.
TEXTS = ["end!\". a| b.|. it'. x!?. \"?",
         "It's a TEST\nline", None, "", "<|endoftext|> a <|startoftext|>", " 'll we'll\t1234 \x85x é ́", "ΑΣ ΑΣ. ß", "word " * 50000,
         "\u212a \u212b \u017ft \u0130x x1.5%. a.b. e\u0301t\u00c9. IT&&&.&' Stra\u00dfe\u00d7 \u1e9e."]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_round_trip(spark, scratch, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [(i * 37 % 101, TEXTS[i % len(TEXTS)], 7) for i in range(40)] + [(None, "no id", 7), (5000, "x", 1), (5000, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    write_tokens(docs, f"{scratch}/t", path)
    direct, expected, start = Tokenizer.from_file(path), [], 0
    for i, text, _ in sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], r[1] or "")):
        ids = np.array([*direct.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_index(spark, f"{scratch}/t").collect()), key=lambda r: r[1]) == expected
    block = spark.read.parquet(f"{scratch}/t/blocks").where("first_id <= 37 and last_id >= 37").first().asDict()
    dictionary = spark.read.parquet(f"{scratch}/t/dictionary").first().content
    assert len(unpack_block(block, dictionary)[block["doc_ids"].index(37)]) == {r[0]: r[2] for r in expected}[37]
    with pytest.raises(ValueError):
        unpack_block(block, b"another")


def test_empty_table(spark, scratch):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/t")
    assert token_index(spark, f"{scratch}/t").count() == 0
