"""Loading the fact feed: current fact table, day extracts, quarantine.

Every writer makes a new table and refuses a path that is taken, so a run that
was stopped is repeated with a path of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.current import latest_versions
from wardlens.operators.quality import reject_reasons
from wardlens.sources.schemas import FACT_COLUMNS
from wardlens.sources.sinks import read_table, write_partitioned
from wardlens.sources.warehouse import Warehouse


def _fact_view(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast("int").alias(c) if c == "date_key" else F.col(c) for c in FACT_COLUMNS])


def write_current_fact(wh: Warehouse, path: str) -> DataFrame:
    """Write the current fact (newest version per fact_key), partitioned by
    ``date_key``, and return the written table."""
    current = latest_versions(wh.raw_fact)
    write_partitioned(current, path, ["date_key"])
    return _fact_view(read_table(wh.spark, path, current.schema))


def extract_day(wh: Warehouse, date_key: int, root: str) -> DataFrame:
    """Write one day of the current fact to ``<root>/date_key=<day>``
    and return it."""
    day = wh.current_fact_for_days([date_key])
    folder = f"{root.rstrip('/')}/date_key={int(date_key)}"
    day.drop("date_key").write.parquet(folder)
    stored = read_table(wh.spark, folder, day.drop("date_key").schema).withColumn("date_key", F.lit(int(date_key)).cast("int"))
    return _fact_view(stored)


def quarantine_rejects(wh: Warehouse, root: str) -> DataFrame:
    """Split the raw feed into rejected and passing rows in one pass.

    Rows are written once, partitioned by ``status`` (``rejected`` or
    ``passed``) under ``<root>/checked``; the current fact of the passing rows
    is written under ``<root>/current``.  Returns the rejected rows:
    ``fact_key, loaded_at, reasons``.
    """
    checked = reject_reasons(wh.raw_fact, wh.dim_location, wh.dim_detail_desc)
    status = F.when(F.size("reasons") > 0, F.lit("rejected")).otherwise(F.lit("passed"))
    checked_path = f"{root.rstrip('/')}/checked"
    checked = checked.withColumn("status", status)
    checked.write.partitionBy("status").parquet(checked_path)
    stored = read_table(wh.spark, checked_path, checked.schema)
    passed = stored.filter(F.col("status") == "passed").select(*FACT_COLUMNS)
    write_partitioned(latest_versions(passed), f"{root.rstrip('/')}/current", ["date_key"])
    rejected = stored.filter(F.col("status") == "rejected")
    return rejected.select("fact_key", "loaded_at", "reasons")
