"""Validity and bed rules on odd rows, and tables that jobs store."""

import datetime as dt
import os

from pyspark.sql import functions as F

from wardlens import jobs
from wardlens.functions.columns import bed_number
from wardlens.plans.analytics import staff_roles_by_day
from wardlens.sources.sinks import write_partitioned


def test_bed_numbers_of_any_length(spark):
    names = ["7", " 12 ", "00", "", "9" * 20, "-" + "9" * 20, "0" * 25 + "5", "A", "1e3", None]
    found = spark.createDataFrame([(n,) for n in names], "name string").select("name", bed_number("name").alias("n")).collect()
    assert [r.n for r in found] == [7, 12, 0, 0, 2**63 - 1, -(2**63), 5, None, None, None]


def test_open_ended_rows_give_no_roles(spark):
    day = lambda d: dt.datetime(2026, 1, d)
    fact = spark.createDataFrame([(20260101,), (20260103,)], "date_key int")
    held = "staff_key long, service_level_key long, valid_from timestamp_ntz, valid_to timestamp_ntz"
    assignments = spark.createDataFrame([(1, 1, day(1), day(2)), (2, 1, day(1), None), (3, 1, None, day(3)), (4, 2, day(1), day(3))], held)
    role = "service_level_key long, service_level_name string, facility_key long, valid_from timestamp_ntz, valid_to timestamp_ntz"
    roles = spark.createDataFrame([(1, "RN", 1, day(1), day(9)), (2, "MD", 1, day(1), None)], role)
    found = staff_roles_by_day(fact, assignments, roles).select("staff_key", F.dayofmonth("day").alias("d")).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (1, 2)]


def test_large_day_is_written_by_several_tasks(spark, tmp_path):
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(0, 200_000, 1, 8).select((F.when(F.col("id") < 10, 1).otherwise(2)).alias("date_key"), F.xxhash64("id").alias("v"))
        write_partitioned(rows, str(tmp_path / "t"), ["date_key"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = [name for name in os.listdir(tmp_path / "t" / "date_key=2") if name.endswith(".parquet")]
    assert len(files) > 1
    assert spark.read.parquet(str(tmp_path / "t")).count() == 200_000


def test_runs_over_two_folders_keep_apart(spark, data_root):
    """A later run over other input leaves the rows of an earlier result as they were."""
    small = jobs.hourly_request_batch(spark, os.path.join(data_root, "sf0.001"))
    before = small.count()
    other = jobs.hourly_request_batch(spark, os.path.join(data_root, "sf0.01"))
    assert other.select("request_id").distinct().count() > small.select("request_id").distinct().count()
    assert small.count() == before
