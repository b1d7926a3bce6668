"""Preference texts from small made-up conversations."""

import pytest

from pitwall.llm import preferences

SCHEMA = "pair_id long, turn long, role string, text string"


def turns(pair, *said):
    return [(pair, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(said)]


def test_common_turns_become_the_prompt(spark):
    chosen = turns(1, "hi", "hello", "more?", "yes, much") + turns(2, "a", "b") + turns(3, "only") + turns(None, "x", "y")
    rejected = turns(1, "hi", "hello", "more?", "no", "why?", "so") + turns(2, "a", "b") + turns(None, "x", None) + turns(None, "x", None)
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in (chosen, rejected)]
    found = {r.pair_id: r for r in preferences.preference_texts(*frames).collect()}
    assert len(found) == 4
    one = found[1]
    assert one.prompt == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\nmore?<|end|>\n"
    learnt = lambda side: [side.text[s.start : s.end] for s in side.learn]
    assert learnt(one.chosen) == ["yes, much<|end|>"] and learnt(one.rejected) == ["no<|end|>", "so<|end|>"]
    assert found[2].chosen.text == found[2].rejected.text == "" and found[2].n_prompt_turns == 2
    assert (found[3].prompt, found[3].rejected.text, found[3].chosen.learn) == ("", "", [])
    assert learnt(found[None].rejected) == ["<|end|>"]
    assert preferences.preference_texts(*(f.limit(0) for f in frames)).count() == 0


def test_no_text_of_a_turn_is_lost(spark):
    # Made-up turns: a turn with several texts, one row read in twice, and a conversation without numbers.
    start = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, 0, "user", None)]
    loose = [(2, None, "user", "hi"), (2, None, "assistant", "hello"), (2, None, "user", "more?")]
    chosen = [*start, (1, 1, "assistant", "yes"), (1, 1, "assistant", "of course"), *loose]
    rejected = [*start[::-1], (1, 1, "assistant", "no"), *loose[:2]]
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in (chosen, rejected)]
    found = {r.pair_id: r for r in preferences.preference_texts(*frames).collect()}
    written = lambda *said: "".join(f"<|{role}|>\n{text}<|end|>\n" for role, text in said)
    assert found[1].prompt == written(("user", ""), ("user", "a"), ("user", "b")) and found[1].n_prompt_turns == 3
    assert found[1].chosen.text == written(("assistant", "of course"), ("assistant", "yes"))
    assert found[1].rejected.text == written(("assistant", "no"))
    assert found[2].prompt == written(("assistant", "hello"), ("user", "hi"))
    assert (found[2].chosen.text, found[2].rejected.text) == (written(("user", "more?")), "")


def test_long_conversations_come_in_parts(spark, monkeypatch):
    monkeypatch.setattr(preferences, "PART_TURNS", 4)
    said = [f"t{i}" for i in range(11)]
    frames = [spark.createDataFrame(turns(1, *said, last), SCHEMA) for last in ("good", "bad")]
    rows = preferences.preference_texts(*frames).orderBy("part").collect()
    assert [r.part for r in rows] == [0, 1, 2]
    whole = "".join(r.prompt for r in rows) + "".join(r.chosen.text for r in rows)
    assert whole == "".join(f"<|{'assistant' if i % 2 else 'user'}|>\n{t}<|end|>\n" for i, t in enumerate([*said, "good"]))


def test_parts_are_cut_by_place_and_join_again(spark, monkeypatch):
    # Made-up turns, numbered from 1 with gaps; the rejected side goes on for longer.
    chosen = [(1, 1 + 7 * i, role, text) for _, i, role, text in turns(1, "hi", "hello", "more?", "yes")]
    rejected = [*chosen[:3], *((1, 22 + 7 * i, "assistant", f"no {i}") for i in range(6))]
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in (chosen, rejected)]
    (whole,) = preferences.preference_texts(*frames).collect()
    monkeypatch.setattr(preferences, "PART_TURNS", 4)
    parts = preferences.preference_texts(*frames)
    rows = parts.orderBy("part").collect()
    assert [(r.part, r.n_prompt_turns, len(r.chosen.learn), len(r.rejected.learn)) for r in rows] == [(0, 3, 1, 1), (1, 0, 0, 4), (2, 0, 0, 1)]
    (again,) = preferences.join_parts(parts).collect()
    assert again == (whole.pair_id, whole.prompt, whole.chosen, whole.rejected, 3)
    assert [again.rejected.text[s.start : s.end] for s in again.rejected.learn] == [f"no {i}<|end|>" for i in range(6)]
