"""Streams and request runs that are stopped midway, and days that lose their rows."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import spark_bag
from tests.warehouse_builder import DAY, segment
from wardlens.operators.current import latest_versions
from wardlens.operators.stitching import stitch_visits
from wardlens.sources.schemas import TABLES
from wardlens.streaming import maintain

NEXT_DAY = DAY + dt.timedelta(days=1)
LATER = dt.datetime(2013, 12, 1)


def land(spark, folder, files):
    """One landing file per list of segments, in the order given."""
    for rows in files:
        spark.createDataFrame(rows, TABLES["fact_activity"]).coalesce(1).write.mode("append").parquet(folder)
    return maintain.fact_stream(spark, folder)


FILES = [
    [segment(1, 1, "08:00:00", 200), segment(2, 1, "09:00:00", 150, day=NEXT_DAY)],
    # The first segment moves to the next day, which leaves its own day empty; the second lasted no time.
    [segment(1, 1, "08:00:00", 200, day=NEXT_DAY, loaded=LATER), segment(2, 1, "09:00:00", 0, day=NEXT_DAY, loaded=LATER)],
]


def expected_visits(spark):
    rows = spark.createDataFrame(sum(FILES, []), TABLES["fact_activity"])
    return spark_bag(stitch_visits(latest_versions(rows)))


def test_corrections_clear_what_they_supersede(spark, tmp_path):
    stream = land(spark, f"{tmp_path}/landing", FILES)
    assert spark_bag(maintain.visit_stitching(stream, f"{tmp_path}/visits")) == expected_visits(spark)
    current = maintain.fact_upsert(stream, f"{tmp_path}/fact").collect()
    assert sorted((row.fact_key, row.in_room_duration) for row in current) == [(1, 200), (2, 0)]


@pytest.mark.parametrize("stopped_at", [0, 1])
def test_stop_between_merge_and_restatement(spark, tmp_path, monkeypatch, stopped_at):
    stream = land(spark, f"{tmp_path}/landing", FILES)
    restate = maintain.restate_visits

    def stopping(number, *rest):
        if number == stopped_at:
            raise RuntimeError("stopped")
        restate(number, *rest)

    with monkeypatch.context() as patched:
        patched.setattr(maintain, "restate_visits", stopping)
        with pytest.raises(StreamingQueryException):
            maintain.visit_stitching(stream, f"{tmp_path}/work")
    assert spark_bag(maintain.visit_stitching(stream, f"{tmp_path}/work")) == expected_visits(spark)
