"""Exposure tracing by simulation, and jobs that follow beds, encounters and late deliveries.

All segments, people and beds are made up for the tests.
"""

import datetime as dt
import random

import pytest
from tests.warehouse_builder import DAY, FROM, TO, build_warehouse, segment
from wardlens import jobs
from wardlens.operators.exposure import trace_exposure
from wardlens.plans import analytics as A
from wardlens.plans import reports as R
from wardlens.plans.refresh import refresh_late_deliveries
from wardlens.sources.schemas import TABLES

SINCE = dt.datetime.combine(DAY, dt.time())
NEXT_DAY = DAY + dt.timedelta(days=1)


def simulated_exposure(segments, first):
    """Second by second at the moments where somebody arrives or is exposed; simultaneous links by their order."""
    stays = [(s[4], s[3], s[6], s[6] + dt.timedelta(seconds=s[9])) for s in segments if s[4] > 0 and s[3] > 0 and s[9] > 0]
    exposed = {first: (SINCE, 0)}
    for moment in sorted({SINCE, *(stay[2] for stay in stays)}):
        rooms = {}
        for person, room, begin, end in stays:
            if begin <= moment < end and end > SINCE:
                rooms.setdefault(room, set()).add(person)
        while True:  # everyone reached at this moment, one generation after another
            options = {}
            for people in rooms.values():
                known = [exposed[p][1] for p in people if p in exposed]
                for person in people if known else ():
                    if person not in exposed:
                        options[person] = min(options.get(person, 10**9), min(known) + 1)
            if not options:
                break
            nearest = min(options.values())
            exposed.update({person: (moment, depth) for person, depth in options.items() if depth == nearest})
    return {(person, at, depth) for person, (at, depth) in exposed.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exposure_equals_simulation(spark, seed):
    """Chains over rooms and midnight, people who arrive in the same second, stays of hours, and earlier contacts."""
    rng = random.Random(seed)
    segments = []
    for key in range(330):
        clock = f"{rng.randrange(24):02}:{rng.choice([0, 0, 20, 59]):02}:{rng.choice([0, 0, 59]):02}"
        seconds = rng.choice([0, 1, 1200, 3600, 9000, 20000])
        segments.append(segment(key, rng.randint(-1, 16), clock, seconds, staff=rng.randint(-1, 30), day=rng.choice([DAY, DAY, NEXT_DAY, DAY - dt.timedelta(days=1)])))
    found = trace_exposure(spark.createDataFrame(segments, TABLES["fact_activity"]), 1, SINCE).collect()
    expected = simulated_exposure(segments, 1)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert len(expected) > 8 and max(depth for *_, depth in expected) > 2


def test_exposure_of_someone_never_seen(spark):
    fact = spark.createDataFrame([segment(1, 1, "08:00:00", 60)], TABLES["fact_activity"])
    assert [tuple(r) for r in trace_exposure(fact, 99, SINCE).collect()] == [(99, SINCE, 0)]


@pytest.fixture
def small(spark, tmp_path):
    return lambda segments: build_warehouse(spark, f"{tmp_path}/wh", segments)


def test_missed_rounding_hours(small):
    wh = small([segment(1, 1, "08:00:00", 200), segment(2, 1, "08:30:00", 200), segment(3, 1, "20:59:00", 7200), segment(4, 2, "00:00:00", 119), segment(5, 3, "23:00:00", 120)])
    qualifying = jobs._qualifying(wh)
    beds = A.unit_bed_days(wh.current_fact, wh.dim_zone, wh.dim_zone_location, wh.dim_location)
    found = {r.location_key: (r.room_bed, r.hours_visited, r.longest_unvisited_hours) for r in A.missed_rounding_hours(qualifying, beds).collect()}
    assert found == {n: (f"R{n}-1", 0, 24) for n in range(1, 13)} | {1: ("R1-1", 2, 11), 3: ("R3-1", 1, 23)}
    census = A.bed_census_by_day(wh.current_fact, wh.dim_zone, wh.dim_zone_location, wh.dim_location).collect()
    assert [r.n_beds for r in census] == [12]


def test_hygiene_counts_once_in_each_unit_and_day(spark, small):
    """Encounter 1 is seen in two units and on two days and cleans hands on the second; encounter 2 never does."""

    def event(key, summary, kind, bed, day=DAY, seconds=60):
        row = list(segment(key, bed, "08:00:00", seconds, day=day))
        row[1], row[2] = summary, kind
        return tuple(row)

    wh = small([event(1, 1, 1, 1), event(2, 1, 1, 2), event(3, 1, 1, 1, NEXT_DAY), event(4, 1, 7, 99, NEXT_DAY, None), event(5, 2, 1, 1), event(6, None, 1, 1)])
    spark.createDataFrame([(1, "In Room"), (7, " hand hygiene ")], TABLES["dim_detail_desc"]).write.mode("overwrite").parquet(wh.path("dim_detail_desc"))
    spark.createDataFrame([(1, "Test", 1, FROM, TO), (2, "Other", 1, FROM, TO)], TABLES["dim_zone"]).write.mode("overwrite").parquet(wh.path("dim_zone"))
    spark.createDataFrame([(1, 1, FROM, TO), (2, 2, FROM, TO)], TABLES["dim_zone_location"]).write.mode("overwrite").parquet(wh.path("dim_zone_location"))
    rows = A.hand_hygiene_by_unit_day(wh.current_fact, wh.dim_detail_desc, wh.dim_zone, wh.dim_zone_location).collect()
    assert {(r.date_key, r.unit): (r.n_encounters, r.n_with_hygiene, r.hygiene_share) for r in rows} == {
        (20131120, "TEST"): (2, 1, 0.5),
        (20131120, "OTHER"): (1, 1, 1.0),
        (20131121, "TEST"): (1, 1, 1.0),
    }


LATER = dt.datetime(2013, 12, 1)
EARLY_ROWS = [segment(1, 1, "08:00:00", 200), segment(2, 1, "08:30:00", 200), segment(3, 2, "09:00:00", 200, day=NEXT_DAY), segment(4, 3, "09:00:00", 200, day=NEXT_DAY + dt.timedelta(days=1))]
#: One new visit, one that moves to the next day, and one that lasted no time.
LATE_ROWS = [
    segment(5, 1, "08:45:00", 150, loaded=LATER),
    segment(2, 1, "08:30:00", 200, day=NEXT_DAY, loaded=LATER),
    segment(3, 2, "09:00:00", 0, day=NEXT_DAY, loaded=LATER),
]
