"""Timelines and staff levels second by second, and reports as they were requested.

All segments, people and requests are made up for the tests.
"""

import datetime as dt
import random

import pytest
from tests.warehouse_builder import DAY, FROM, TO, segment
from wardlens.operators.timeline import staff_timeline
from wardlens.plans.staff_levels import unit_staff_levels_by_hour
from wardlens.sources.schemas import TABLES
from wardlens.sources.warehouse import open_warehouse

MIDNIGHT = dt.datetime.combine(DAY, dt.time())


def random_segments(seed, people=4, beds=5, count=120):
    """Stays around full hours and midnight, many of which start or end together."""
    rng = random.Random(seed)
    return [
        segment(
            key, rng.randint(-1, beds), f"{rng.choice([0, 1, 1, 2, 23]):02}:{rng.choice([0, 10, 59]):02}:{rng.choice([0, 0, 58]):02}",
            rng.choice([0, 1, 2, 60, 600, 610, 4000]), staff=rng.randint(0, people),
        )
        for key in range(count)
    ]


def seconds_of(row):
    begin = int((row[6] - MIDNIGHT).total_seconds())
    return range(begin, begin + row[9]) if row[3] > 0 and row[4] > 0 else ()


@pytest.mark.parametrize("seed", [1, 2])
def test_timeline_equals_simulation(spark, seed):
    segments = random_segments(seed)
    place = {}
    for row in sorted(segments, key=lambda row: (row[6], row[0])):
        place.update({(row[4], second): row[3] for second in seconds_of(row)})
    expected = []
    for person, second in sorted(place):
        room = place[person, second]
        if expected and expected[-1][:2] == [person, room] and expected[-1][3] == second:
            expected[-1][3] += 1
        else:
            expected.append([person, room, second, second + 1])
    found = staff_timeline(spark.createDataFrame(segments, TABLES["fact_activity"])).orderBy("staff_key", "from_time").collect()
    at = lambda time: int((time - MIDNIGHT).total_seconds())
    assert [[r.staff_key, r.location_key, at(r.from_time), at(r.to_time)] for r in found] == expected


def test_staff_levels_equal_simulation(spark):
    segments = random_segments(3)
    zones = spark.createDataFrame([(1, "North", 1, FROM, TO), (2, "south ", 1, FROM, TO)], TABLES["dim_zone"])
    links = [(1, 1), (1, 2), (2, 2), (2, 3), (2, 4), (2, 4)]
    bridge = spark.createDataFrame([(zone, bed, FROM, TO) for zone, bed in links], TABLES["dim_zone_location"])
    there = {}
    for row in segments:
        for zone in {zone for zone, bed in links if bed == row[3]}:
            for second in seconds_of(row):
                there.setdefault((zone, second), set()).add(row[4])
    expected = {}
    for zone, day in {(zone, second // 86400) for zone, second in there}:
        for hour in range(24):
            levels = [len(there.get((zone, day * 86400 + hour * 3600 + s), ())) for s in range(3600)]
            expected[DAY + dt.timedelta(days=day), 1, {1: "NORTH", 2: "SOUTH"}[zone], hour] = (min(levels), max(levels), pytest.approx(sum(levels) / 3600))
    found = unit_staff_levels_by_hour(spark.createDataFrame(segments, TABLES["fact_activity"]), zones, bridge).collect()
    assert len(found) == len(expected) and {tuple(r[:4]): tuple(r[4:]) for r in found} == expected
