"""The warehouse bundle: one object that reads every table of a folder.

Tables are Parquet, one per name, read with their declared schema.  The raw
fact feed holds repeats and corrected re-deliveries; ``current_fact`` and
``current_fact_for_days`` give the current version of each segment.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.current import latest_versions, latest_versions_for_days
from wardlens.sources.schemas import TABLES


@dataclass
class Warehouse:
    """Readers for the tables under ``folder`` (``<folder>/<name>.parquet``).

    ``current_fact_path`` points at a current-fact table written by
    :func:`wardlens.plans.loading.write_current_fact`, partitioned by
    ``date_key``; when given, reports read it with partition pruning instead
    of resolving versions from the raw feed.
    """

    spark: SparkSession
    folder: str
    current_fact_path: str | None = None
    paths: dict[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return self.paths.get(name, f"{self.folder.rstrip('/')}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        schema = TABLES.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    @property
    def raw_fact(self) -> DataFrame:
        return self.table("fact_activity")

    @property
    def current_fact(self) -> DataFrame:
        """One row per fact_key: its most recently loaded version."""
        if self.current_fact_path:
            return self.spark.read.parquet(self.current_fact_path)
        return latest_versions(self.raw_fact)

    def current_fact_for_days(self, date_keys: Iterable[int]) -> DataFrame:
        """Current rows of the given days, without rewriting the whole feed."""
        keys = sorted({int(k) for k in date_keys})
        if self.current_fact_path:
            from pyspark.sql import functions as F

            return self.spark.read.parquet(self.current_fact_path).filter(F.col("date_key").isin(keys))
        return latest_versions_for_days(self.raw_fact, keys)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES and name != "fact_activity":
            return self.table(name)
        raise AttributeError(name)


def open_warehouse(spark: SparkSession, folder: str, **kwargs) -> Warehouse:
    """Open the tables of ``folder``."""
    return Warehouse(spark, folder, **kwargs)
