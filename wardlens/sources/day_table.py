"""A table of days that numbered batches restate.

Each batch writes the whole content of the days it touches to a folder of its
own, then lists these days in the table's log.  Readers take each day from the
newest batch in the log.  So nothing is overwritten, a half-written batch stays
unseen, a day that became empty is empty, and a batch that runs again starts
from what was there before it.  Superseded folders may be deleted when no
reader uses them any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens.sources.sinks import table_exists, write_partitioned

_LOG = "batch long, date_key int, part string, filled boolean"


class DayTable:
    """Rows of ``schema``, which has an integer ``date_key``, under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def restate(self, batch: int, days: Sequence[int], rows: DataFrame) -> None:
        """Replace the content of ``days`` by ``rows``, which lie on these days only."""
        if not days:
            return
        part = uuid.uuid4().hex
        folder = f"{self.path}/parts/part={part}"
        write_partitioned(rows.select(*self.schema.names), folder, ["date_key"])
        stored = self.spark.read.schema(self.schema).parquet(folder)
        filled = {row.date_key for row in stored.select("date_key").distinct().collect()}
        entries = [(batch, day, part, day in filled) for day in days]
        self.spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def read(self, days: Sequence[int] | None = None, before: int | None = None) -> DataFrame:
        """The rows of ``days`` (all by default), as they were before a batch if one is given."""
        folders = []
        if table_exists(self.spark, f"{self.path}/log"):
            log = self.spark.read.schema(_LOG).parquet(f"{self.path}/log")
            if before is not None:
                log = log.where(F.col("batch") < before)
            if days is not None:
                log = log.where(F.col("date_key").isin(list(days)))
            newest = log.groupBy("date_key").agg(F.max(F.struct("batch", "part", "filled")).alias("last"))
            folders = [f"{self.path}/parts/part={r.last.part}/date_key={r.date_key}" for r in newest.collect() if r.last.filled]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("part", T.StringType())]))
        return stored.option("basePath", f"{self.path}/parts").parquet(*folders).select(*self.schema.names)
