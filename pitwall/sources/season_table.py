"""A stored table whose seasons are replaced one by one.

The rows of every write lie in a folder of their own, partitioned by season.  A
short list says which folder holds each season now.  An update writes only the
seasons it replaces, then adds a new list as a single file.  Readers follow the
latest list, so they see the table before an update or after it, also when the
update stops halfway.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.sources import sinks

LIST_SCHEMA = "version long, season int, batch string"


class SeasonTable:
    """Rows of ``schema``, which has an integer ``season``, under ``path``.  One writer at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _latest(self) -> tuple[int, dict[int | None, str]]:
        try:
            lists = self.spark.read.schema(LIST_SCHEMA).parquet(f"{self.path}/seasons")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        version = lists.agg(F.max("version")).first()[0] or 0
        # A table without seasons has a list too, with an entry that has no folder.
        return version, {r.season: r.batch for r in lists.where(F.col("version") == version).collect() if r.batch}

    def seasons(self) -> list[int | None]:
        """The seasons that have rows."""
        return sorted(self._latest()[1], key=lambda s: (s is None, s))

    def read(self) -> DataFrame:
        """The current rows."""
        columns = [f.name for f in self.schema.fields]
        folders = [self._folder(batch, season) for season, batch in self._latest()[1].items()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        parts = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("batch", T.StringType())]))
        return parts.option("basePath", f"{self.path}/rows").parquet(*folders).select(*columns)

    def _folder(self, batch: str, season: int | None) -> str:
        return f"{self.path}/rows/batch={batch}/season={'__HIVE_DEFAULT_PARTITION__' if season is None else season}"

    def replace(self, rows: DataFrame, seasons: list[int | None] | None = None) -> None:
        """Replace the given seasons, or all, by their ``rows``; a season without rows is empty afterwards."""
        version, now = self._latest()
        if seasons is not None:
            listed = F.col("season").isin([s for s in seasons if s is not None])
            rows = rows.where(F.coalesce(listed, F.lit(None in seasons)))
        batch = uuid.uuid4().hex
        folder = f"{self.path}/rows/batch={batch}"
        sinks.write_race_partitioned(rows.select(*[f.name for f in self.schema.fields]), folder)
        written = self.spark.read.schema(self.schema).parquet(folder).select("season").distinct().collect()
        kept = {} if seasons is None else {s: b for s, b in now.items() if s not in seasons}
        now = kept | {r.season: batch for r in written}
        entries = [(version + 1, s, b) for s, b in now.items()] or [(version + 1, None, None)]
        self.spark.createDataFrame(entries, LIST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/seasons")
