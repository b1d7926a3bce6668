"""Quality rules whose limits follow each language and source.

Fixed limits fail where a source or a language differs from the rest.  Here
each measure's usual range is learnt from all documents: a quantile sketch per
language and source, merged per language.  The fewer documents a source has, the
more its limits lean on those of its language.  A document fails where a measure lies far outside the range of its group.  All of
it is DataFrame expressions over one text at a time; no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.tables import SPACE, read_table, stored, whole_text

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8

SKETCH_SIZE = 800
LANGUAGE_WEIGHT = 10  # a source with so many documents weighs as much as its language
FENCE = 3.0  # how many spreads beyond the quartiles a measure may lie

# Measures and the least spread that counts, so that a uniform source does not
# reject a document over a small difference.
SPREADS = {"mean_word_chars": 1.0, "symbol_share": 0.01, "upper_share": 0.04, "dup_line_share": 0.15}


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _covered(windows: Column) -> Column:
    """How many words lie in windows whose hash occurs at least twice."""
    by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(p: Column) -> Column:
        twin = lambda x, j: (F.get(p, j - 1)["h"] == x["h"]) | (F.get(p, j + 1)["h"] == x["h"])
        return F.transform(F.filter(p, lambda x, j: F.coalesce(twin(x, j), F.lit(False))), lambda x: x["i"])

    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    add = lambda a, i: F.struct(
        (a["n"] + i + WINDOW - F.greatest(a["end"], i)).cast("long").alias("n"), (i + WINDOW).alias("end")
    )
    return F.aggregate(F.sort_array(_let(by_hash, repeated)), start, add, lambda a: a["n"])


def measure(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Each row as ``row`` beside its language, source and measures."""
    df = docs.select(
        F.struct("*").alias("row"), F.col(lang).alias("lang"), F.col(source).alias("source"), whole_text(text).alias("text")
    )
    df = df.withColumn("words", F.array_remove(F.split("text", f"{SPACE}+"), ""))
    df = df.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^ \t-\r]")))
    df = df.withColumn("word_hashes", F.transform("words", lambda w: F.xxhash64(w)))
    df = df.select(
        "row",
        "lang",
        "source",
        "word_hashes",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    parts = lambda i: [F.get("word_hashes", i + k) for k in range(WINDOW)]
    many = F.sequence(F.lit(0), (F.col("n_words") - WINDOW).cast("int"))
    windows = F.when(F.col("n_words") >= WINDOW, F.transform(many, lambda i: F.xxhash64(*parts(i))))
    df = df.withColumn("windows", F.coalesce(windows, F.array().cast("array<long>")))
    any_repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    return df.select(
        "row", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.when(any_repeated, _covered(F.col("windows"))).otherwise(F.lit(0)).cast("long").alias("n_repeat_words"),
        F.try_divide("word_chars", "n_words").alias("mean_word_chars"),
        F.try_divide("n_symbols", "word_chars").alias("symbol_share"),
        F.try_divide("n_upper", "word_chars").alias("upper_share"),
        F.try_divide("n_dup_lines", "n_lines").alias("dup_line_share"),
        # A filter that uses this number stays above the measures.  Spark would otherwise move it
        # below them and compute each word list anew for every word.
        F.monotonically_increasing_id().alias("measured"),
    )


def limits(measured: DataFrame) -> DataFrame:
    """The range each measure may take, per language and source."""
    counted = measured.where(F.col("n_words") >= MIN_WORDS)
    size = F.lit(SKETCH_SIZE)
    by_source = counted.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(m, size).alias(m) for m in SPREADS)
    )
    by_source = stored(by_source, "quality-sketches")
    by_lang = by_source.groupBy(F.col("lang").alias("any_lang")).agg(
        *(F.kll_merge_agg_double(m, size).alias(f"all_{m}") for m in SPREADS)
    )
    both = by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("any_lang")))
    own = F.col("n") / (F.col("n") + LANGUAGE_WEIGHT)
    ranges = []
    for m, least in SPREADS.items():
        quantile = lambda sketch, q: F.kll_sketch_get_quantile_double(sketch, F.lit(q))
        q1, q3 = (own * quantile(m, q) + (1 - own) * quantile(f"all_{m}", q) for q in (0.25, 0.75))
        reach = FENCE * F.greatest(q3 - q1, F.lit(least))
        ranges += [(q1 - reach).alias(f"least_{m}"), (q3 + reach).alias(f"most_{m}")]
    return stored(both.select(F.col("lang").alias("in_lang"), F.col("source").alias("in_source"), *ranges), "quality-limits")


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Each row as ``row`` with its measures, base_failed and kept.

    A text fails the base rules with fewer than 20 words, or when over 30 % of
    its words stand in eight-word windows that occur twice or more in it.  Null
    texts count as empty and fail.  A null language or source is a group like
    any other; repeated rows are judged alike.
    """
    measured = measure(docs, text, lang, source)
    same = F.col("lang").eqNullSafe(F.col("in_lang")) & F.col("source").eqNullSafe(F.col("in_source"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    usual = F.lit(True)
    for m in SPREADS:
        usual &= F.coalesce(F.col(m).between(F.col(f"least_{m}"), F.col(f"most_{m}")), F.lit(True))
    judged = measured.join(limits(measured), same, "left").withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & usual)


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The documents that pass, with all their columns."""
    return judge(docs, text, lang, source).where("kept and measured >= 0").select("row.*")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document in ``documents``."""
    return judge(read_table(spark, root, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "mean_word_chars", "symbol_share", "upper_share", "dup_line_share",
    )
