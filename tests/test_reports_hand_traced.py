"""Hand-traced visit cases through the full reports.

A small warehouse built by the test: unit 'Test' of facility 1 with twelve
beds, roles RN (1), PCT (2) and LPN (3), staff 11 Pat Adams (RN) and 12 Sam
Young (PCT).  Each case has its own bed; unless stated a segment is staff 11,
role 0 and complete.  Names and rows are made up for the test.
"""

import datetime as dt

import pytest

from tests.warehouse_builder import build_warehouse, segment
from wardlens.plans import reports as R

AS_OF = dt.datetime(2013, 11, 20, 23, 59, 1)
DAY = 20131120

CASES = [
    # 1: gap of 9 merges; the minimum is inclusive
    segment(1, 1, "07:00:00", 60), segment(2, 1, "07:01:09", 60),
    # 2: gap of 10 splits
    segment(3, 2, "07:00:00", 60), segment(4, 2, "07:01:10", 60),
    # 3: below the minimum
    segment(5, 3, "07:00:00", 119),
    # 4: nested segment links to its neighbour's end, not the latest end
    segment(6, 4, "08:00:00", 300), segment(7, 4, "08:00:10", 20), segment(8, 4, "08:02:00", 130),
    # 5: crosses an hour boundary
    segment(9, 5, "09:59:00", 55), segment(10, 5, "10:00:00", 70),
    # 6: matches both its person and its role, so it enters twice
    segment(11, 6, "11:00:00", 60, role=1),
    # 7: two people in the same second
    segment(12, 7, "12:00:00", 200), segment(13, 7, "12:00:00", 200, staff=12),
    # 8: one person twice
    segment(14, 8, "13:00:00", 200), segment(15, 8, "13:30:00", 200),
    # 9: a NULL role never links
    segment(16, 9, "14:00:00", 70, role=None), segment(17, 9, "14:01:12", 70, role=None),
    # 10: another role in between breaks the visit
    segment(18, 10, "15:00:00", 70, staff=0, role=1),
    segment(19, 10, "15:00:30", 10, staff=0, role=2),
    segment(20, 10, "15:01:12", 70, staff=0, role=1),
    # 11: incomplete activity
    segment(21, 11, "16:00:00", 200, complete=False),
    # 12: over an hour
    segment(22, 12, "17:00:00", 3725),
]


@pytest.fixture(scope="module")
def wh(spark, tmp_path_factory):
    return build_warehouse(spark, str(tmp_path_factory.mktemp("hand")), CASES)


def test_visit_detail(wh):
    rows = R.visit_detail(wh, AS_OF, "Test", "RN, PCT, LPN").collect()
    got = [(r.room_bed, r.start_time, r.name, r.time_in_room) for r in rows]
    assert got == [
        ("R1-1", "07:00:00", "Adams, Pat (RN)", "02:00"),
        ("R12-1", "17:00:00", "Adams, Pat (RN)", "01:02:05"),
        ("R4-1", "08:00:00", "Adams, Pat (RN)", "05:20"),
        ("R4-1", "08:02:00", "Adams, Pat (RN)", "02:10"),
        ("R5-1", "09:59:00", "Adams, Pat (RN)", "02:05"),
        ("R6-1", "11:00:00", "Unknown User (RN)", "02:00"),
        ("R7-1", "12:00:00", "Adams, Pat (RN)", "03:20"),
        ("R7-1", "12:00:00", "Young, Sam (PCT)", "03:20"),
        ("R8-1", "13:00:00", "Adams, Pat (RN)", "03:20"),
        ("R8-1", "13:30:00", "Adams, Pat (RN)", "03:20"),
    ]


def test_visit_detail_dedupe_keeps_a_single_entry(wh):
    rows = R.visit_detail(wh, AS_OF, "Test", "RN, PCT, LPN", dedupe_matches=True).collect()
    assert len(rows) == 9
    assert all(r.room_bed != "R6-1" for r in rows)


def test_hourly_bed_visits(wh):
    rows = R.hourly_bed_visits(wh, AS_OF, "Test", "RN, PCT, LPN").collect()
    spine = [r for r in rows if r.room_bed is None]
    beds = [(r.room_bed, r.num_of_staff, r.hours, r.hour_of_day) for r in rows if r.room_bed is not None]
    assert len(spine) == 24 and all(r.num_of_staff == 0 for r in spine)
    assert [r.hour_of_day for r in spine] == [f"{h:02d}" for h in range(24)]
    assert beds == [
        ("R1-1", 1, "7 AM", "07"),
        ("R12-1", 1, "5 PM", "17"),
        ("R4-1", 2, "8 AM", "08"),
        ("R5-1", 1, "9 AM", "09"),
        ("R6-1", 1, "11 AM", "11"),
        ("R7-1", 1, "12 PM", "12"),
        ("R8-1", 2, "1 PM", "13"),
    ]
    assert rows[0].room_bed is None


def test_all_activity_counts_incomplete_segments(wh):
    rows = R.hourly_bed_visits_all_activity(wh, AS_OF, "Test", "RN, PCT, LPN", start_time="01:00:00").collect()
    beds = {(r.room_bed, r.hour_of_day): r.num_of_staff for r in rows if r.room_bed is not None}
    assert len(beds) == 8 and beds[("R11-1", "16")] == 1


def test_null_unit_or_roles_leave_only_hour_rows(wh):
    for unit, levels in [(None, "RN"), ("Test", None)]:
        rows = R.hourly_bed_visits(wh, AS_OF, unit, levels).collect()
        assert len(rows) == 24 and all(r.room_bed is None for r in rows)


def test_last_anchor_moves_a_visit_to_its_last_hour(wh):
    rows = R.hourly_bed_visits_preview(wh, AS_OF, "Test", "RN, PCT, LPN", facility=1, limit=100, gap=10, min_duration=120).collect()
    beds = {(r.room_bed, r.hour_of_day) for r in rows if r.room_bed is not None}
    assert ("R5-1", "10") in beds and ("R5-1", "09") not in beds


def test_preview_counts_at_most_the_first_rows(wh):
    rows = R.hourly_bed_visits_preview(wh, AS_OF, "Test", "RN, PCT, LPN", facility=1, limit=4).collect()
    assert sum(r.num_of_staff for r in rows if r.room_bed is not None) <= 4
