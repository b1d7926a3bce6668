"""Quality measures against a brute-force version; limits that follow the source."""

import re

from pitwall.llm.quality_rules import judge, keep_good, limits, measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def prose(i, n=60):
    return " ".join(f"w{(i * 7919 + k * 104729) % 9973}" for k in range(n)) + "."


# Made-up texts with repeats that overlap, touch and stand apart.
EIGHT = "a b c d e f g h"
ODD = [
    None, "", " \n\t ", "one", EIGHT, f"{EIGHT} {EIGHT}", "x " * 30, f"{EIGHT} {prose(1)} {EIGHT} i {prose(2)} {EIGHT} i",
    "line\nline\n\n \nLine\nline", "é# $5 %\x0b|<b>", prose(3, 5000), f"{prose(4, 300)}\n" * 3,
]


def test_measures_equal_brute_force(spark):
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(ODD)], "doc_id long, text string, lang string, source string")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for r in judge(docs).collect():
        assert tuple(r[n] for n in names) == measures(ODD[r["row"]["doc_id"]]), ODD[r["row"]["doc_id"]]
        n, repeated = r["n_words"], r["n_repeat_words"]
        assert r["base_failed"] == (n < 20 or 100 * repeated > 30 * n)
        assert not (r["base_failed"] and r["kept"])


def test_limits_follow_the_source(spark):
    # One source writes plain text, the other marks every word; each is usual at home.
    marked = lambda i: prose(i).replace(" ", "# ")
    rows = [(i, prose(i), "en", "plain", i) for i in range(150)] + [(i + 200, marked(i), "en", "marked", i) for i in range(150)]
    rows += [(900, marked(900), "en", "plain", 0), (901, marked(901), "en", "marked", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert {r[0] for r in rows} - {r.doc_id for r in kept.collect()} == {900}


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


def test_limits_move_smoothly_with_the_size_of_a_source(spark):
    # Two sources of one language; the limits of the smaller one lean on both, without a jump at any size.
    tops = []
    for n in (99, 100, 101):
        rows = [(i, prose(i), "en", "plain") for i in range(450)] + [(i + 900, "w#" + " ab#c" * 40, "en", "marked") for i in range(n)]
        found = limits(measure(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
        tops.append(found.where("in_source = 'marked'").first()["most_symbol_share"])
    assert abs(tops[0] - tops[1]) < 0.01 and abs(tops[1] - tops[2]) < 0.01
