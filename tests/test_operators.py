"""Operator laws and boundary cases on small rows built by the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.warehouse_builder import segment
from wardlens.functions.columns import boundary_diff, ts_literal, valid_at
from wardlens.operators import overlap as O
from wardlens.operators import stitching as S
from wardlens.operators.current import latest_versions, latest_versions_for_days
from wardlens.operators.dimensions import list_tokens, real_beds
from wardlens.sources.schemas import FACT_ACTIVITY, TABLES


def fact(spark, rows):
    return spark.createDataFrame(rows, FACT_ACTIVITY)


def test_real_beds_reads_names_as_whole_numbers(spark):
    names = ["0", "00", "1", "99", "100", "150", "199", "200", "A", "Bay", None, " 2 ", "", "1.5"]
    t = dt.datetime(2020, 1, 1)
    rows = [(i, "R", n, 1, t, t) for i, n in enumerate(names)]
    kept = {r.bed_name for r in real_beds(spark.createDataFrame(rows, TABLES["dim_location"])).collect()}
    assert kept == {"00", "1", "99", "200", " 2 ", ""}


def test_validity_floors_bounds_but_not_the_date(spark):
    rows = [(dt.datetime(2013, 11, 10, 15), dt.datetime(2013, 11, 20, 18)), (dt.datetime(2013, 11, 10), None)]
    df = spark.createDataFrame(rows, "valid_from timestamp_ntz, valid_to timestamp_ntz")
    probes = {
        dt.datetime(2013, 11, 10, 0, 0): [True, None],
        dt.datetime(2013, 11, 20, 0, 0): [True, None],
        dt.datetime(2013, 11, 20, 0, 0, 1): [False, None],
    }
    for t, expected in probes.items():
        got = [r[0] for r in df.select(valid_at("valid_from", "valid_to", ts_literal(t))).collect()]
        assert got == expected


def test_list_tokens_keep_empty_tokens_and_positions(spark):
    df = spark.createDataFrame([(1, "RN, PCT,,LPN"), (2, None), (3, "RN,")], "request_id long, level_list string")
    rows = list_tokens(df, "level_list", ["request_id"]).orderBy("request_id", "pos").collect()
    assert [(r.request_id, r.pos, r.token) for r in rows] == [
        (1, 0, "RN"), (1, 1, " PCT"), (1, 2, ""), (1, 3, "LPN"), (2, 0, None), (3, 0, "RN"), (3, 1, ""),
    ]


def test_latest_versions_ignore_repeats_order_and_older_versions(spark):
    base = segment(1, 1, "07:00:00", 60, loaded=dt.datetime(2013, 11, 20, 8))
    newer = base[:9] + (90, False, dt.datetime(2013, 11, 21, 8))
    other = segment(2, 1, "07:05:00", 30, staff=None, role=None)
    rows = [base, newer, base, other, other]
    got = {r.fact_key: (r.in_room_duration, r.complete) for r in latest_versions(fact(spark, rows)).collect()}
    assert got == {1: (90, False), 2: (30, True)}
    shuffled = list(reversed(rows))
    assert sorted(latest_versions(fact(spark, shuffled)).collect()) == sorted(latest_versions(fact(spark, rows)).collect())
    by_day = latest_versions_for_days(fact(spark, rows), [20131120]).collect()
    assert sorted(r.fact_key for r in by_day) == [1, 2] and {r.in_room_duration for r in by_day} == {90, 30}


def test_stitching_cases(spark):
    rows = [
        segment(1, 1, "07:00:00", 60), segment(2, 1, "07:01:09", 60),
        segment(3, 2, "07:00:00", 60), segment(4, 2, "07:01:10", 60),
        segment(6, 4, "08:00:00", 300), segment(7, 4, "08:00:10", 20), segment(8, 4, "08:02:00", 130),
        segment(16, 9, "14:00:00", 70, role=None), segment(17, 9, "14:01:12", 70, role=None),
        segment(18, 10, "15:00:00", 70, staff=0, role=1), segment(19, 10, "15:00:30", 10, staff=0, role=2),
        segment(20, 10, "15:01:12", 70, staff=0, role=1),
        segment(30, 11, "09:00:00", 0), segment(31, 11, "09:00:05", 50, staff=None),
        segment(32, 11, "09:00:40", 50, staff=None),
    ]
    visits = S.stitch_visits(fact(spark, rows)).collect()
    got = sorted((v.location_key, v.start_time_key, v.duration, v.n_segments, v.first_fact_key) for v in visits)
    assert got == sorted([
        (1, 86400 - 25200, 120, 2, 1),
        (2, 86400 - 25200, 60, 1, 3), (2, 86400 - 25270, 60, 1, 4),
        (4, 86400 - 28800, 320, 2, 6), (4, 86400 - 28920, 130, 1, 8),
        (9, 86400 - 50400, 70, 1, 16), (9, 86400 - 50472, 70, 1, 17),
        (10, 86400 - 54000, 70, 1, 18), (10, 86400 - 54030, 10, 1, 19), (10, 86400 - 54072, 70, 1, 20),
        (11, 86400 - 32405, 50, 1, 31), (11, 86400 - 32440, 50, 1, 32),
    ])


def _random_fact(spark, n=300, seed=7, locations=3, people=4):
    rnd = random.Random(seed)
    rows = []
    for k in range(n):
        day = dt.date(2026, 2, 1) + dt.timedelta(days=rnd.randint(0, 2))
        start = dt.datetime.combine(day, dt.time(rnd.randint(0, 23), rnd.randint(0, 59), rnd.randint(0, 59)))
        start += dt.timedelta(microseconds=rnd.choice([0, 250000, 999999]))
        dur = rnd.choice([None, -5, 0, 1, 2, 3, 4, 5, 9, 30, 200, rnd.randint(1, 90000)])
        staff = rnd.choice([None, -1, 0, 1, 2, 3, people])
        role = rnd.choice([None, 0, 1, 2])
        key = day.year * 10000 + day.month * 100 + day.day
        secs = start.hour * 3600 + start.minute * 60 + start.second
        rows.append((k, k % 40, 1, rnd.randint(1, locations), staff, role, start, key, 86400 - secs, dur,
                     rnd.choice([True, False, None]), start))
    return fact(spark, rows)


def _brute_counts(intervals, unit):
    a = intervals.alias("a")
    b = intervals.alias("b")
    end = F.when(F.col("a.end_time") > F.col("b.end_time"), F.col("b.end_time")).otherwise(F.col("a.end_time"))
    cond = (
        (F.col("a.location_key") == F.col("b.location_key"))
        & ((F.col("a.staff_key") != F.col("b.staff_key")) | (F.col("a.service_level_key") != F.col("b.service_level_key")))
        & F.col("b.event_time").between(F.col("a.event_time"), F.col("a.end_time"))
        & (boundary_diff(F.col("b.event_time"), end, unit) > 2)
    )
    pairs = a.join(b, cond)
    return {r.location_key: r.n for r in pairs.groupBy(F.col("a.location_key").alias("location_key")).agg(F.count(F.lit(1)).alias("n")).collect()}


def test_overlap_counts_equal_brute_force_pairs(spark):
    current = _random_fact(spark)
    for unit in ("hour", "second"):
        intervals = O.presence_intervals(current, unit=unit)
        counts = {r.location_key: r.n_overlaps for r in O.overlap_counts(intervals, unit=unit).collect()}
        assert counts == _brute_counts(intervals, unit)
    pairs = O.overlap_pairs(O.presence_intervals(current, unit="second"), unit="second", bucket_seconds=600)
    by_location = {r.location_key: r["count"] for r in pairs.groupBy("location_key").count().collect()}
    assert by_location == _brute_counts(O.presence_intervals(current, unit="second"), "second")


def test_copresence_equals_brute_force(spark):
    current = _random_fact(spark, n=200, seed=3)
    spans = O.stay_spans(current)
    a, b = spans.alias("a"), spans.alias("b")
    shared = F.least("a._end", "b._end") - F.greatest("a._start", "b._start")
    brute = (
        a.join(b, (F.col("a.location_key") == F.col("b.location_key")) & (F.col("a.staff_key") < F.col("b.staff_key")))
        .filter(shared > 0)
        .groupBy(F.col("a.staff_key").alias("staff_a"), F.col("b.staff_key").alias("staff_b"))
        .agg(F.round(F.sum(shared) / 1_000_000).cast("long").alias("s"), F.count(F.lit(1)).alias("n"))
    )
    expected = {(r.staff_a, r.staff_b): (r.s, r.n) for r in brute.collect()}
    got = {(r.staff_a, r.staff_b): (r.shared_seconds, r.n_stay_pairs) for r in O.staff_copresence(current, 900).collect()}
    assert got == expected


def test_chains_and_running_durations_agree_with_visits(spark):
    current = _random_fact(spark, n=400, seed=11, locations=1, people=1)
    visits = {r.first_fact_key: (r.duration, r.n_segments) for r in S.stitch_visits(current).collect()}
    chains = S.linked_chains(current).collect()
    longest = {}
    for c in chains:
        if c.n_rows > longest.get(c.head_fact_key, (0, 0))[1]:
            longest[c.head_fact_key] = (c.chain_duration, c.n_rows)
    for first, (duration, n) in visits.items():
        assert longest[first] == (duration, n)
    assert len(chains) == sum(n * (n + 1) // 2 for _, n in visits.values())
    running = S.running_visit_duration(current).collect()
    last = {}
    for r in running:
        if r.position >= last.get(r.first_fact_key, (0, 0))[0]:
            last[r.first_fact_key] = (r.position, r.running_duration)
    assert {k: v[1] for k, v in last.items()} == {k: d for k, (d, _) in visits.items()}
    total = sum(d for d, _ in visits.values())
    assert total == current.filter("in_room_duration > 0").agg(F.sum("in_room_duration")).first()[0]
