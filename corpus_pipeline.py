"""A training corpus from raw documents, stage by stage.

Each stage reads what the one before it kept and passes on documents with the
same columns; the last returns their token pieces.  A stage's result must be
written before the next one starts, which frees the tables that it needed.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm import exact_copies, mixing, near_copies, pieces, quality_rules
from pitwall.llm.tables import temporary_tables
from pitwall.sources.sizing import run_dir

KNOWN_CHUNKS = 300_000  # half the usual number, as workers still hold memory of earlier stages

_tables = ExitStack()


def start_stage(spark: SparkSession) -> None:
    """Free the tables of the stage before and keep track of this one's."""
    _tables.close()
    _tables.enter_context(temporary_tables(spark))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    start_stage(spark)
    return quality_rules.keep_good(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    start_stage(spark)
    return exact_copies.drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, 80 % in common."""
    start_stage(spark)
    return near_copies.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned out to tempered source weights, shuffled."""
    start_stage(spark)
    return mixing.mix_sources(docs).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of every document's best segmentations."""
    start_stage(spark)
    return pieces.encode_pieces(docs, most_chunks=KNOWN_CHUNKS)


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mixing", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    out = run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
