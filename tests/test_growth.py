"""Steps whose cost must not outgrow their input: what is shuffled, and what one task holds."""

import datetime as dt

from tests.warehouse_builder import build_warehouse, segment
from wardlens.operators import exposure
from wardlens.operators import overlap as O
from wardlens.operators.current import latest_versions
from wardlens.operators.stitching import stitch_visits
from wardlens.plans import reports
from wardlens.sources.schemas import TABLES
from wardlens.streaming import maintain


def fact(spark, rows):
    return spark.createDataFrame(rows, TABLES["fact_activity"])


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


ROWS = [segment(1, 1, "08:00:00", 60), segment(2, 1, "08:00:30", 60, staff=12), segment(3, 1, "08:30:00", 60, staff=12)]


def test_versions_are_compared_after_one_shuffle(spark):
    plan = plan_of(latest_versions(fact(spark, ROWS)))
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan


def test_overlaps_are_counted_in_one_pass(spark):
    counts = O.overlap_counts(O.presence_intervals(fact(spark, ROWS), unit="second"), unit="second")
    assert plan_of(counts).count("Scan ") == 1
    assert [tuple(row) for row in counts.collect()] == [(1, 1)]


def test_stays_of_earlier_days_are_counted_in_tasks_of_one_day(spark):
    """A busy location is shared out by day, and a stay of 60 hours still pairs with one that starts two days later."""
    later = segment(4, 1, "09:00:00", 60, staff=13, day=dt.date(2013, 11, 22))
    counts = O.overlap_counts(O.presence_intervals(fact(spark, [*ROWS, later])), unit="hour")
    assert ", day#" in plan_of(counts)
    assert [tuple(row) for row in counts.collect()] == [(5, 1)]


def test_a_long_gap_keeps_stays_from_being_compared(spark):
    """Stays half an hour apart share no bucket."""
    assert O.BUCKET_SECONDS < 1800
    pairs = O.overlap_pairs(O.presence_intervals(fact(spark, ROWS), unit="second"), unit="second")
    assert [(row.fact_key_a, row.fact_key_b, row.overlap_seconds) for row in pairs.collect()] == [(1, 2, 30)]


def test_stays_are_not_shuffled_by_person(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pieces = exposure.stay_pieces(fact(spark, ROWS))
        exposed = spark.createDataFrame([(11, dt.datetime(2013, 11, 20))], "staff_key long, exposed_at timestamp_ntz")
        plan = plan_of(exposure.first_meetings(pieces, exposed))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan


def test_repeated_delivery_restates_nothing(spark, tmp_path):
    current = maintain.current_table(spark, str(tmp_path))
    assert maintain.merge_into_current(fact(spark, ROWS), 0, current) == [20131120]
    assert maintain.merge_into_current(fact(spark, ROWS), 1, current) == []
    assert current.read().count() == len(ROWS)


LATE = [segment(4, 1, "08:02:00", 300, staff=12)]


def test_a_late_row_leaves_its_day_as_stored(spark, tmp_path):
    """The row is stored alone, and its key's older version is found in the day that it leaves."""
    current = maintain.current_table(spark, str(tmp_path))
    maintain.merge_into_current(fact(spark, ROWS), 0, current)
    moved = segment(1, 1, "08:00:00", 60, day=dt.date(2013, 11, 21), loaded=dt.datetime(2013, 12, 1))
    assert maintain.merge_into_current(fact(spark, [*LATE, moved]), 1, current) == [20131120, 20131121]
    stored = [row.fact_key for row in spark.read.option("recursiveFileLookup", "true").parquet(f"{current.path}/added").collect()]
    assert sorted(stored) == [1, 1, 2, 3, 4]
    assert sorted((row.date_key, row.fact_key) for row in current.read().collect()) == [(20131120, 2), (20131120, 3), (20131120, 4), (20131121, 1)]


def test_a_late_row_restates_only_its_persons_visits(spark, tmp_path):
    current = maintain.current_table(spark, str(tmp_path))
    visits = maintain._visit_table(current, str(tmp_path))
    for number, rows in enumerate([ROWS, LATE]):
        maintain.merge_into_current(fact(spark, rows), number, current)
        maintain.restate_visits(number, current, visits)
    added, removed = visits.changes(1)
    assert {row.staff_key for row in added.unionByName(removed).collect()} == {12}
    assert sorted(map(tuple, visits.read().collect()), key=str) == sorted(map(tuple, stitch_visits(current.read()).collect()), key=str)


def test_counts_follow_changes_of_late_rows(spark, tmp_path):
    """A correction takes away the only long visit of an hour, and a late row brings one."""
    path = str(tmp_path)
    shorter = segment(1, 1, "08:00:00", 5, loaded=dt.datetime(2013, 12, 1))
    files = [[segment(1, 1, "08:00:00", 200), segment(2, 1, "10:00:00", 200)], [shorter, segment(3, 2, "09:00:00", 200)]]
    dim_time = build_warehouse(spark, f"{path}/wh", ROWS).dim_time
    for rows in files:
        fact(spark, rows).coalesce(1).write.mode("append").parquet(f"{path}/landing")
    stream = maintain.fact_stream(spark, f"{path}/landing")
    hours = maintain.hourly_bed_counts(stream, dim_time, f"{path}/hours").collect()
    assert sorted((row.location_key, row.hour_of_day, row.num_of_staff) for row in hours) == [(1, 10, 1), (2, 9, 1)]
    busy = maintain.busy_locations(stream, f"{path}/busy", more_than=0).collect()
    assert sorted(map(tuple, busy)) == [(1, 2), (2, 1)]
    stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{path}/busy/busy_by_day/added")
    assert stored.agg({"n_events": "sum"}).first()[0] == 3 and stored.count() == 2


def test_more_requests_are_dealt_to_more_tasks(spark, tmp_path, monkeypatch):
    wh = build_warehouse(spark, str(tmp_path), ROWS)
    beds = spark.createDataFrame([(n, 20131120, 1, "R1-1") for n in range(100)], "request_id long, date_key int, location_key long, room_bed string")
    monkeypatch.setattr(reports, "MATCHES_PER_TASK", 10)
    assert reports.match_tasks(wh, beds) == 31
    assert reports.match_tasks(wh, beds.limit(1)) == int(spark.conf.get("spark.sql.shuffle.partitions"))
