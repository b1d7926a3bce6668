"""Size-checked broadcast joins and session-derived storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A side is broadcast only when it has at most this many rows and its
# estimated size is at most this many bytes; beyond either bound the planner
# (with adaptive execution) picks a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 128 * 1024 * 1024


def row_bytes(schema: T.StructType) -> int:
    """A generous per-row size estimate: 8 bytes per number, 48 per text, 256 per nested value."""
    total = 16
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, (T.StringType, T.BinaryType)):
            total += 48
        elif isinstance(t, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
            total += 256
        else:
            total += 8
    return total


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether ``df`` fits both bounds: rows, and rows times the estimated row size.

    Counting stops past the tighter of the two row bounds.
    """
    limit = min(max_rows, max_bytes // row_bytes(df.schema))
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the side's rows.

    The count is one cheap job over a small dimension; a side above the bound
    is returned unhinted so that a sort-merge or shuffled hash join is used.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the checkpoint folder, lineage cut.

    A bare eager checkpoint computes the plan twice (once to count, once to
    write the files); persisting first lets the write read the cached
    blocks.  The cache is dropped once the files are written.
    """
    work_dir(df.sparkSession)
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder of the work folder and read back.

    Later steps read its files instead of computing it again, and their size
    tells the planner which joins can broadcast it.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables: ``spark.checkpoint.dir``.

    When the session names none, a local-mode session gets a fresh local
    folder; any other session must name a shared folder, since executors on
    other machines could not read a folder local to the driver.
    """
    d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder shared by all executors")
        d = tempfile.mkdtemp(prefix="pitwall-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"
