"""Structured Streaming jobs that keep the current fact and its results up to date.

The raw segment feed lands as Parquet files in load order.  Each micro-batch
is merged into the current-fact table by ``fact_key`` (the newest
``loaded_at`` wins, so repeats and late, older versions change nothing).
Derived tables follow the rows that the merge added and removed:

* visits: every (day, location, person) with such a row is stitched again from
  the current fact, so a late segment can join, split or extend visits already
  written, and all other visits stay as they are;
* visits per start, which give the hourly distinct start counts per location
  and day;
* attributed-event counts per day and location.

Counts are stored as what each batch changes, and summed at read time.

Tables are :class:`~wardlens.sources.change_table.ChangeTable` folders: a batch
adds its changes and overwrites nothing.  ``foreachBatch`` may rerun the last
batch after a restart.  It then starts from the state before that batch, and
finds and stores the same changes, so a stop at any point neither loses nor
doubles rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens.operators.stitching import DAY_GROUP, stitch_visits
from wardlens.plans.analytics import hourly_start_counts, qualifying_visits
from wardlens.plans.reports import attributed
from wardlens.sources.change_table import ChangeTable
from wardlens.sources.schemas import FACT_ACTIVITY, FACT_COLUMNS
from wardlens.sources.storage import store_rows


def fact_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The raw feed landing in ``landing_dir`` as a stream, oldest files first."""
    return (
        spark.readStream.schema(FACT_ACTIVITY)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def _days(df: DataFrame) -> list[int]:
    """Distinct day keys; bounded by the calendar, not the data."""
    return sorted(r[0] for r in df.select("date_key").distinct().collect())


def current_table(spark: SparkSession, work_dir: str) -> ChangeTable:
    schema = spark.createDataFrame([], FACT_ACTIVITY).select(*FACT_COLUMNS).schema
    return ChangeTable(spark, f"{work_dir}/current", schema, "fact_key")


def merge_into_current(batch: DataFrame, batch_id: int, current: ChangeTable) -> list[int]:
    """Merge a batch of raw rows into the current-fact table.

    Returns the days whose content changed.  The batch is compared with the keys and
    versions of the table alone, and whole rows are read only where one is replaced.
    """
    stored = current.versions(before=batch_id)
    stored = stored.select("fact_key", F.col("loaded_at").alias("stored_at"), F.col("date_key").alias("stored_day"))
    newest_first = Window.partitionBy("fact_key").orderBy(F.desc("loaded_at"), F.desc("stored_at"))
    compared = batch.select(*FACT_COLUMNS).join(stored, "fact_key", "left").withColumn("place", F.row_number().over(newest_first))
    newer = compared.where("place = 1 AND (stored_at IS NULL OR loaded_at > stored_at)").drop("place", "stored_at")

    def replaced(added: DataFrame) -> DataFrame:
        keys = store_rows(added.where("stored_day IS NOT NULL").select("fact_key", F.col("stored_day").alias("date_key")))
        return current.read(_days(keys), before=batch_id, among=keys)

    return current.record(batch_id, newer, replaced)


def restate_visits(batch_id: int, current: ChangeTable, visits: ChangeTable, gap: int = 10) -> None:
    """Stitch again the visits of each (day, location, person) whose segments a batch changed."""
    added, removed = current.changes(batch_id)
    earlier_days = F.col("date_key").isin(current.days(before=batch_id))
    groups = added.select(*DAY_GROUP).unionByName(removed.select(*DAY_GROUP)).where(earlier_days)
    groups = store_rows(groups.distinct())
    days = _days(groups)
    kept = current.read(days, before=batch_id, among=groups).join(removed.select("fact_key"), "fact_key", "left_anti")
    visits.record(batch_id, stitch_visits(kept.unionByName(added), gap), lambda _: visits.read(days, before=batch_id, among=groups))


def _signed(added: DataFrame, removed: DataFrame) -> DataFrame:
    """Both kinds of rows, with 1 or -1 as their ``change``."""
    return added.withColumn("change", F.lit(1)).unionByName(removed.withColumn("change", F.lit(-1)))


def record_starts(batch_id: int, visits: ChangeTable, dim_time: DataFrame, starts: ChangeTable) -> None:
    """Record by how much a batch changed the number of qualifying visits at each start."""
    changed = _signed(*[qualifying_visits(rows, dim_time) for rows in visits.changes(batch_id)])
    per_start = changed.groupBy("date_key", "location_key", "hour_of_day", "start_time_key")
    starts.record(batch_id, per_start.agg(F.sum("change").alias("n_visits")).where("n_visits != 0"))


def record_busy_counts(batch_id: int, current: ChangeTable, counts: ChangeTable) -> None:
    """Record by how much a batch changed the attributed-event counts per day and location."""
    changed = _signed(*current.changes(batch_id))
    per_location = changed.filter(attributed(changed) & F.col("summary_id").isNotNull()).groupBy("date_key", "location_key")
    counts.record(batch_id, per_location.agg(F.sum("change").alias("n_events")).where("n_events != 0"))


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def fact_upsert(stream: DataFrame, work_dir: str) -> DataFrame:
    """Keep the table under ``work_dir`` equal to the current fact of the stream."""
    current = current_table(stream.sparkSession, work_dir)
    run_stream(stream, lambda batch, number: merge_into_current(batch, number, current), f"{work_dir}/checkpoint")
    return current.read()


def _visit_table(current: ChangeTable, work_dir: str) -> ChangeTable:
    empty = current.spark.createDataFrame([], current.schema)
    return ChangeTable(current.spark, f"{work_dir}/visits", stitch_visits(empty).schema, "first_fact_key")


def visit_stitching(stream: DataFrame, work_dir: str, gap: int = 10) -> DataFrame:
    """Keep a table under ``work_dir`` equal to the stitched visits of the stream."""
    current = current_table(stream.sparkSession, work_dir)
    visits = _visit_table(current, work_dir)

    def handle(batch: DataFrame, number: int) -> None:
        if merge_into_current(batch, number, current):
            restate_visits(number, current, visits, gap)

    run_stream(stream, handle, f"{work_dir}/checkpoint")
    return visits.read()


def hourly_bed_counts(stream: DataFrame, dim_time: DataFrame, work_dir: str) -> DataFrame:
    """Keep hourly distinct visit-start counts per location and day current."""
    current = current_table(stream.sparkSession, work_dir)
    visits = _visit_table(current, work_dir)
    schema = T.StructType.fromDDL("date_key int, location_key long, hour_of_day int, start_time_key int, n_visits long")
    starts = ChangeTable(current.spark, f"{work_dir}/starts", schema, "start_time_key")

    def handle(batch: DataFrame, number: int) -> None:
        if merge_into_current(batch, number, current):
            restate_visits(number, current, visits)
            record_starts(number, visits, dim_time, starts)

    run_stream(stream, handle, f"{work_dir}/checkpoint")
    per_start = starts.versions().groupBy("date_key", "location_key", "hour_of_day", "start_time_key")
    left = per_start.agg(F.sum("n_visits").alias("n_visits")).where("n_visits > 0")
    return hourly_start_counts(left).select("date_key", "location_key", "hour_of_day", "num_of_staff")


def busy_locations(stream: DataFrame, work_dir: str, more_than: int = 1) -> DataFrame:
    """Keep per-location attributed-event counts of the stream current."""
    current = current_table(stream.sparkSession, work_dir)
    schema = T.StructType.fromDDL("date_key int, location_key long, n_events long")
    counts = ChangeTable(current.spark, f"{work_dir}/busy_by_day", schema, "location_key")

    def handle(batch: DataFrame, number: int) -> None:
        if merge_into_current(batch, number, current):
            record_busy_counts(number, current, counts)

    run_stream(stream, handle, f"{work_dir}/checkpoint")
    totals = counts.versions().groupBy("location_key").agg(F.sum("n_events").alias("n_events"))
    return totals.filter(F.col("n_events") > more_than).select("location_key", "n_events")
