"""Builds a small warehouse folder for tests from hand-written segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wardlens.sources.schemas import TABLES
from wardlens.sources.warehouse import open_warehouse

DAY = dt.date(2013, 11, 20)
FROM = dt.datetime(2013, 1, 1)
TO = dt.datetime(2099, 12, 31)


def segment(fact_key, bed, clock, seconds, staff=11, role=0, complete=True, day=DAY, loaded=None):
    h, m, s = (int(x) for x in clock.split(":"))
    start = dt.datetime.combine(day, dt.time(h, m, s))
    key = day.year * 10000 + day.month * 100 + day.day
    return (
        fact_key, fact_key, 1, bed, staff, role, start, key, 86400 - (h * 3600 + m * 60 + s), seconds, complete,
        loaded or start + dt.timedelta(hours=1),
    )


def dim_time(spark):
    seconds = spark.range(86400).select(F.col("id").cast("int").alias("s"))
    hour = (F.col("s") / 3600).cast("int")

    def two(c):
        return F.lpad(c.cast("string"), 2, "0")

    rows = seconds.select(
        (F.lit(86400) - F.col("s")).cast("int").alias("time_key"),
        F.col("s").alias("seconds_past_midnight"),
        F.concat_ws(":", two(hour), two((F.col("s") / 60).cast("int") % 60), two(F.col("s") % 60)).alias("time_of_day"),
        two(hour).alias("hour_of_day"),
        F.when(hour % 12 == 0, F.lit(12)).otherwise(hour % 12).cast("string").alias("hour_12"),
        F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM")).alias("ampm"),
        two((F.col("s") / 60).cast("int") % 60).alias("minute_of_hour"),
        two(F.col("s") % 60).alias("second_of_minute"),
    )
    unknown = spark.createDataFrame([(-1, -1, "-1", "-1", "-1", "-1", "-1", "-1")], TABLES["dim_time"])
    return rows.unionByName(unknown)


def build_warehouse(spark, folder, segments, beds=12):
    def write(name, rows):
        spark.createDataFrame(rows, TABLES[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

    write("fact_activity", segments)
    write("dim_zone", [(1, "Test", 1, FROM, TO)])
    write("dim_zone_location", [(1, n, FROM, TO) for n in range(1, beds + 1)])
    write("dim_location", [(n, f"R{n}", "1", n, FROM, TO) for n in range(1, beds + 1)])
    write("dim_service_level", [(1, "RN", 1, FROM, TO), (2, "PCT", 1, FROM, TO), (3, "LPN", 1, FROM, TO)])
    write("dim_staff", [(11, "Pat", "Adams", FROM, TO), (12, "Sam", "Young", FROM, TO)])
    write("dim_staff_service_level", [(11, 1, FROM, TO), (12, 2, FROM, TO)])
    write("dim_detail_desc", [(1, "In Room")])
    write("report_requests", [])
    dim_time(spark).write.mode("overwrite").parquet(f"{folder}/dim_time.parquet")
    return open_warehouse(spark, folder)
