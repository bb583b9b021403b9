"""A table that numbered batches change row by row.

Each batch stores the rows that it adds, by day, and apart from them the rows
that it removes, then lists both in the table's log.  Stored rows are never
written again, so a late row costs no more than an early one.  A row is in the
table unless a later batch removed the row of its day and key.

A half-written batch stays unseen, and a batch that runs again starts from what
was there before it and replaces its first attempt.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens.sources.sinks import table_exists

_LOG = "batch long, part string, days array<int>"


class ChangeTable:
    """Rows of ``schema``, which has an integer ``date_key``, under ``path``; ``key`` tells the rows of a day apart."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str):
        self.spark, self.path, self.schema, self.key = spark, path, schema, key

    def record(self, batch: int, added: DataFrame, removed: Callable[[DataFrame], DataFrame] | None = None) -> list[int]:
        """Add rows, and remove those that ``removed`` finds for the stored new ones; returns the days of both."""
        part = uuid.uuid4().hex
        folder = f"{self.path}/added/batch={batch}/part={part}"
        added.write.partitionBy("date_key").parquet(folder)
        stored = self.spark.read.schema(added.schema).parquet(folder)
        days = {row.date_key for row in stored.select("date_key").distinct().collect()}
        if removed:
            folder = f"{self.path}/removed/batch={batch}/part={part}"
            removed(stored).select(*self.schema.names).write.parquet(folder)
            gone = self.spark.read.schema(self.schema).parquet(folder)
            days |= {row.date_key for row in gone.select("date_key").distinct().collect()}
        if days:
            self.spark.createDataFrame([(batch, part, sorted(days))], _LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return sorted(days)

    def _listed(self, before: int | None = None) -> dict[int, tuple[str, list[int]]]:
        """The part and the days of each batch."""
        if not table_exists(self.spark, f"{self.path}/log"):
            return {}
        log = self.spark.read.schema(_LOG).parquet(f"{self.path}/log").collect()
        return {row.batch: (row.part, row.days) for row in sorted(log) if before is None or row.batch < before}

    def days(self, before: int | None = None) -> list[int]:
        """The days that batches have changed."""
        return sorted({day for _, days in self._listed(before).values() for day in days})

    def _stored(self, kind: str, parts: dict[int, tuple[str, list[int]]]) -> DataFrame:
        """The rows that batches added or removed, with the number of the ``batch``."""
        schema = T.StructType([*self.schema.fields, T.StructField("batch", T.LongType()), T.StructField("part", T.StringType())])
        folders = [f"{self.path}/{kind}/batch={batch}/part={part}" for batch, (part, _) in parts.items()]
        folders = [folder for folder in folders if table_exists(self.spark, folder)]
        if not folders:
            return self.spark.createDataFrame([], schema).drop("part")
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/{kind}").parquet(*folders).select(*self.schema.names, "batch")

    def changes(self, batch: int) -> tuple[DataFrame, DataFrame]:
        """The rows that a batch added, and those that it removed."""
        parts = {number: part for number, part in self._listed().items() if number == batch}
        return tuple(self._stored(kind, parts).drop("batch") for kind in ("added", "removed"))

    def versions(self, before: int | None = None) -> DataFrame:
        """All rows ever added, those removed since included."""
        return self._stored("added", self._listed(before)).drop("batch")

    def read(self, days: Sequence[int] | None = None, before: int | None = None, among: DataFrame | None = None) -> DataFrame:
        """The rows of ``days`` (all by default), as they were before a batch if one is given.

        ``among`` holds distinct values of some columns; other rows are left out.
        """
        parts = self._listed(before)
        if days is not None:
            parts = {batch: part for batch, part in parts.items() if set(days) & set(part[1])}
        rows, gone = self._stored("added", parts), self._stored("removed", parts)
        if days is not None:
            rows, gone = (side.where(F.col("date_key").isin(list(days))) for side in (rows, gone))
        if among is not None:
            named = among.toDF(*[f"_{name}" for name in among.columns])
            rows = rows.join(named, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in among.columns], "left_semi")
        gone = gone.select(F.col("date_key").alias("_day"), F.col(self.key).alias("_key"), F.col("batch").alias("_removed_in"))
        removed = (F.col("date_key") == F.col("_day")) & (F.col(self.key) == F.col("_key")) & (F.col("batch") < F.col("_removed_in"))
        return rows.join(gone, removed, "left_anti").select(*self.schema.names)
