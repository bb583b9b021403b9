"""Keeping published hourly counts up to date as late deliveries arrive.

The current fact and the counts are stored by day.  A delivery is merged into
the stored fact, and only the days whose rows changed are counted again, from
the stored fact; all other days keep their files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens.plans.batch import daily_unit_hourly_visits
from wardlens.sources.day_table import DayTable
from wardlens.sources.warehouse import Warehouse
from wardlens.streaming.maintain import current_table, merge_into_current

COUNTS = "date_key int, unit string, location_key long, room_bed string, hour_of_day int, num_of_staff long"
CELL = ["date_key", "unit", "location_key", "hour_of_day"]


class PublishedCounts:
    """The stored current fact and the hourly counts of every unit and day, under ``path``."""

    def __init__(self, wh: Warehouse, path: str, facility: int = 1):
        self.wh, self.facility = wh, facility
        self.fact = current_table(wh.spark, path)
        self.counts = DayTable(wh.spark, f"{path}/counts", T.StructType.fromDDL(COUNTS))

    def load(self, number: int, delivery: DataFrame) -> list[int]:
        """Merge delivery ``number`` and refresh the days it changes; returns these days.

        A load that was stopped is repeated under its number, and starts from what was there before it.
        """
        days = merge_into_current(delivery, number, self.fact)
        self.counts.restate(number, days, daily_unit_hourly_visits(self.wh, self.facility, fact=self.fact.read(days)))
        return days

    def changes(self, number: int, days: list[int]) -> DataFrame:
        """Every count that load ``number`` changed, with 0 where a cell is missing."""
        old = self.counts.read(days, before=number).select(*CELL, F.col("num_of_staff").alias("old"))
        new = self.counts.read(days, before=number + 1).select(*CELL, F.col("num_of_staff").alias("new"))
        both = old.join(new, CELL, "full").fillna(0, ["old", "new"]).where("old != new")
        return both.select(*CELL, F.col("old").alias("old_num_of_staff"), F.col("new").alias("new_num_of_staff"))


def refresh_late_deliveries(wh: Warehouse, path: str, since: dt.datetime, facility: int = 1) -> DataFrame:
    """Publish counts from everything loaded before ``since``, load the rest, and list every count that changed."""
    published = PublishedCounts(wh, path, facility)
    late = F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz")
    published.load(0, wh.raw_fact.where(~late))
    return published.changes(1, published.load(1, wh.raw_fact.where(late)))
