"""Training text from preferred and rejected conversations.

The turns that both conversations of a pair begin with are the prompt and are
written once.  What follows is written for each side, with the spans that a
model should learn: what the assistant says there, not what others say.

All steps are DataFrame expressions.  Turns are aligned by their number and
counted block by block, and a very long conversation comes out as several rows
(``part``), each of a bounded number of messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import stored
from pitwall.operators.ordered import block_of, running_sum

PART_TURNS = 500
OPEN, AFTER_ROLE, CLOSE = "<|", "|>\n", "<|end|>\n"
SPANS = "array<struct<start: int, end: int>>"


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), F.coalesce(turn["role"], F.lit("")), F.lit(AFTER_ROLE), F.coalesce(turn["text"], F.lit("")), F.lit(CLOSE))


def _completion(side: str, assistant: str) -> Column:
    """The text of one side's turns, and the spans of it that the assistant wrote."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        end = state["at"] + F.length(turn["text"])
        begin = state["at"] + F.lit(len(OPEN) + len(AFTER_ROLE)) + F.length(F.coalesce(turn["role"], F.lit("")))
        span = F.array(F.struct(begin.alias("start"), (end - 1).alias("end"))).cast(SPANS)  # without the last line feed
        return F.struct(end.alias("at"), F.when(turn["role"] == assistant, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    turns = F.col(side)
    text = F.array_join(F.transform(turns, lambda t: t["text"]), "")
    return F.struct(text.alias("text"), F.aggregate(turns, start, add, lambda s: s["spans"]).alias("learn"))


def preference_texts(chosen: DataFrame, rejected: DataFrame, assistant: str = "assistant") -> DataFrame:
    """Pair conversations (pair_id, turn, role, text) into prompt and completions.

    Returns pair_id, part, prompt, chosen and rejected (each text and the
    character spans to learn), n_prompt_turns.  ``part`` counts from 0 and is
    0 alone for conversations of up to 500 messages, however these are numbered.
    A longer one is cut after every 500 messages of each side, and only all its
    parts together are a pair: ``join_parts`` puts them into one row.

    A null role or text counts as empty when written and equals only null.  A
    turn with several roles or texts has them all, in order of role and text;
    only identical rows count once.  Turns without a number come first, in that
    order too.  A conversation without a partner has an empty prompt and an
    empty other side; equal conversations are all prompt.
    """
    said = ["turn", "role", "text"]
    sides = [
        df.select("pair_id", F.col("turn").cast("long").alias("turn"), "role", "text", F.lit(s == "c").alias("c"), F.lit(s == "r").alias("r"))
        for s, df in (("c", chosen), ("r", rejected))
    ]
    turns = sides[0].union(sides[1]).groupBy("pair_id", *said).agg(F.max("c").alias("c"), F.max("r").alias("r"))
    turns = turns.select("pair_id", F.struct(*said).alias("said"), "c", "r")
    # The first difference of each pair is a minimum, which needs no order within the pair.
    split = turns.groupBy(F.col("pair_id").alias("in_pair")).agg(F.min(F.when(F.col("c") != F.col("r"), F.col("said"))).alias("split"))
    turns = turns.join(split, F.col("pair_id").eqNullSafe(F.col("in_pair")))
    shared = F.col("split").isNull() | (F.col("said") < F.col("split"))
    turns = turns.select(F.struct("pair_id").alias("pair"), "said", shared.alias("shared"), F.explode(F.array_compact(F.array(
        F.when(F.col("c"), F.lit("c")), F.when(F.col("r"), F.lit("r"))))).alias("side"), F.lit(1).alias("one"))
    # Each side's messages are counted on their own, so that neither side's length cuts the other.
    block = F.coalesce(block_of(F.col("said.turn")), F.lit(-(2**63)))
    placed = running_sum(stored(turns, "aligned-turns"), ["pair", "side"], "said", "one", "place", block)
    of = lambda when: F.when(when, F.col("said"))
    pieces = placed.select(
        "pair.pair_id", F.floor((F.col("place") - 1) / PART_TURNS).alias("part"),
        of(F.col("shared") & (F.col("side") == "c")).alias("p"), *(of(~F.col("shared") & (F.col("side") == s)).alias(s) for s in "cr"),
    )
    written = lambda s: F.transform(F.sort_array(F.collect_list(s)), lambda t: F.struct(t["role"].alias("role"), _rendered(t).alias("text")))
    parts = pieces.groupBy("pair_id", "part").agg(*(written(s).alias(s) for s in "pcr"))
    return parts.select(
        "pair_id", "part",
        F.array_join(F.transform("p", lambda t: t["text"]), "").alias("prompt"),
        _completion("c", assistant).alias("chosen"),
        _completion("r", assistant).alias("rejected"),
        F.size("p").alias("n_prompt_turns"),
    )


def join_parts(parts: DataFrame) -> DataFrame:
    """One row per pair from the parts that ``preference_texts`` returns, with the same columns but ``part``.

    A pair's whole text has to fit into one row.
    """

    def joined(side: str) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("learn"))

        def add(state: Column, part: Column) -> Column:
            moved = F.transform(part[side]["learn"], lambda x: F.struct((x["start"] + state["at"]).alias("start"), (x["end"] + state["at"]).alias("end")))
            return F.struct((state["at"] + F.length(part[side]["text"])).alias("at"), F.concat(state["learn"], moved.cast(SPANS)).alias("learn"))

        text = F.array_join(F.transform("parts", lambda p: p[side]["text"]), "")
        return F.struct(text.alias("text"), F.aggregate("parts", start, add, lambda x: x["learn"]).alias("learn")).alias(side)

    rows = parts.groupBy("pair_id").agg(F.sort_array(F.collect_list(F.struct("part", "prompt", "chosen", "rejected"))).alias("parts"), F.sum("n_prompt_turns").alias("n"))
    prompt = F.array_join(F.transform("parts", lambda p: p["prompt"]), "").alias("prompt")
    return rows.select("pair_id", prompt, joined("chosen"), joined("rejected"), F.col("n").alias("n_prompt_turns"))
