"""The corpus stages, one after the other, on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(2000)]
    clean = [" ".join(rng.choices(words, k=120)) + "." for _ in range(60)]
    near = clean[0].rsplit(" ", 2)[0] + " changed end."
    # Besides clean texts: an exact copy with other spaces, a near copy, one too short, and one that repeats itself.
    texts = [*clean, clean[3].replace(" ", "  "), near, "too short", " ".join(["same words again and again in this text"] * 40), None]
    rows = [(i, t, "en", rng.choice(["web", "web", "books"]), len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        kept.append([r.doc_id for r in docs.select("doc_id").collect()])
        assert docs.columns == columns or number == 4
    assert len(kept[0]) == len(set(kept[0])) and not {62, 63, 64} & set(kept[0]) and len(kept[0]) >= 55
    assert set(kept[0]) - set(kept[1]) == {60} & set(kept[0])
    assert set(kept[1]) - set(kept[2]) == {61} & set(kept[1])
    assert set(kept[3]) <= set(kept[2]) and sorted(kept[3]) == sorted(kept[4]) and len(kept[3]) > 20
    assert corpus_pipeline.run(spark, scratch).count() > 20
