"""Matching segments to the rosters of many requests at once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import spark_bag
from tests.warehouse_builder import FROM, TO, build_warehouse, segment
from wardlens.operators.dimensions import REQUEST_SCHEMA, level_roster, named_roster, request_beds, with_request_dates
from wardlens.plans import reports
from wardlens.sources.schemas import TABLES

MIDNIGHT, NOON = dt.datetime(2013, 11, 20), dt.datetime(2013, 11, 20, 12)


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("entries"))
    segments = [
        segment(1, 1, "07:00:00", 200),
        segment(2, 1, "08:00:00", 200, role=1),
        segment(3, 2, "09:00:00", 200, staff=12, role=3),
        segment(4, 2, "10:00:00", 200, staff=0, role=2),
        segment(5, 2, "11:00:00", 200, staff=None, role=None),
        segment(6, 2, "11:30:00", 200, staff=12, complete=None),
    ]
    wh = build_warehouse(spark, folder, segments, beds=2)
    # Person 12 gives up role 2 during the day, so only a request for midnight still finds them in it.
    held = [(11, 1, FROM, TO), (11, 1, FROM, TO), (11, 3, FROM, TO), (12, 2, FROM, dt.datetime(2013, 11, 20, 8)), (12, 3, FROM, None)]
    names = [(11, "Pat", "Adams", FROM, TO), (11, "Pat", "Brown", FROM, TO), (12, None, "Young", FROM, TO)]
    for name, rows in (("dim_staff_service_level", held), ("dim_staff", names)):
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{folder}/new_{name}.parquet")
        wh.paths[name] = f"{folder}/new_{name}.parquet"
    asked = [
        (n, moment, 1, "Test", levels, completed)
        for n, (moment, levels, completed) in enumerate(
            (m, text, c) for m in (MIDNIGHT, NOON) for text in ("RN, LPN", "pct", "RN,,pct,RN", None, "nobody") for c in (True, False)
        )
    ]
    return wh, with_request_dates(spark.createDataFrame(asked, REQUEST_SCHEMA))


@pytest.mark.parametrize("named", [False, True])
def test_entries_are_those_of_the_listed_rosters(case, named):
    wh, requests = case
    beds = request_beds(requests, wh.dim_zone, wh.dim_zone_location, wh.dim_location)
    keys = ["request_id", "fact_key", "matched_as"]
    if named:
        keys.append("entry_name")
        roster = named_roster(requests, wh.dim_service_level, wh.dim_staff_service_level, wh.dim_staff)
        roster = roster.withColumn("entry_name", F.concat("staff_name", F.lit(" ("), "level_name", F.lit(")")))
    else:
        roster = level_roster(requests, wh.dim_service_level, wh.dim_staff_service_level).withColumn("entry_name", F.lit(None))
    placed = reports.placed_segments(wh.current_fact, beds, requests)
    matched_as = F.when(F.col("is_staff"), "staff").otherwise("role")
    key = F.when(F.col("is_staff"), F.col("staff_key")).otherwise(F.col("service_level_key"))
    expected = placed.join(roster, "request_id").where(key == F.col("roster_key")).withColumn("matched_as", matched_as)
    found = spark_bag(reports.request_entries(wh, wh.current_fact, beds, requests, named=named).select(*keys))
    assert found == spark_bag(expected.select(*keys))
    assert {key[2] for key in found} == {"staff", "role"}


@pytest.mark.parametrize("report", [reports.visit_detail_rows, reports.hourly_visit_report, reports.hourly_staff_counts])
def test_matched_segments_are_stitched_where_they_were_joined(spark, case, report):
    """Matches grow with requests times segments, so they must not be shuffled on their way to the visits."""
    wh, requests = case
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = report(wh, requests)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    steps = [line.strip(" :+-") for line in plan.splitlines()]
    window = next(n for n, step in enumerate(steps) if step.startswith("Window"))
    joined = next(n for n, step in enumerate(steps) if step.startswith("SortMergeJoin [date_key") and n > window)
    assert not [step for step in steps[window:joined] if step.startswith("Exchange")]


@pytest.mark.parametrize("report", [reports.visit_detail_rows, reports.hourly_visit_report, reports.hourly_staff_counts])
def test_a_busy_bed_is_shared_out_among_tasks(case, monkeypatch, report):
    wh, requests = case
    expected = spark_bag(report(wh, requests))
    monkeypatch.setattr(reports, "MATCHES_PER_TASK", 40)
    assert spark_bag(report(wh, requests)) == expected
    beds = request_beds(requests, wh.dim_zone, wh.dim_zone_location, wh.dim_location)
    entries = reports.request_entries(wh, wh.current_fact, beds, requests, tasks=4)
    assert entries.select("location_key", "share").distinct().count() > 2


def test_hour_rows_count_starts_of_all_beds_once(spark, case):
    """An hour whose every second has a start, over two beds, gets no empty row; one with a free second does."""
    wh, requests = case
    start = lambda hour: (F.lit(86400 - hour * 3600) - F.col("id")).cast("long").alias("start_time_key")
    bed = (F.col("id") % 2).alias("location_key")
    full, short = spark.range(3600).select(start(7), bed), spark.range(3599).select(start(8), bed).union(spark.range(1).select(start(8), bed))
    visits = full.union(short).select(F.lit(0).cast("long").alias("request_id"), F.lit(20131120).alias("date_key"), "location_key", F.lit("R").alias("room_bed"), "start_time_key")
    rows = reports.hourly_report_rows(requests.where("request_id = 0"), visits, wh.dim_time, "start_time_key").collect()
    assert {r.hour_of_day for r in rows if r.room_bed is None} == {f"{h:02}" for h in range(24) if h != 7}
    assert sorted((r.hour_of_day, r.num_of_staff, r.hours) for r in rows if r.room_bed) == [
        ("07", 1800, "7 AM"), ("07", 1800, "7 AM"), ("08", 1799, "8 AM"), ("08", 1800, "8 AM")
    ]
