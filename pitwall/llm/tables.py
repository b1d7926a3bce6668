"""Reading the corpus tables and keeping intermediate ones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.sources.sizing import run_dir

# White space as the corpus counts it: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[ \t-\r]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


_temporary: list[list[tuple[str, T.StructType]]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Tables stored inside are emptied at the end, except those to ``keep``.

    Nothing that is still to be computed may read them.
    """
    _temporary.append([])
    try:
        yield
    finally:
        for path, schema in _temporary.pop():
            spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(path)


def stored(df: DataFrame, job: str, keep: bool = False) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    The copy survives lost executors, and its size on disk lets Spark choose
    a broadcast join only where the table really is small.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    # Within nested blocks, a table to keep belongs to the outer one.
    if len(_temporary) > keep:
        _temporary[-1 - keep].append((path, df.schema))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(text: str = "text") -> Column:
    """The document's text, null counting as empty."""
    return F.coalesce(F.col(text), F.lit(""))
