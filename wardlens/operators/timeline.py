"""Where each person was at every moment.

Badges are often recorded in two rooms at once.  A person is where the stay
that started last has them; when it ends, an earlier one still running counts
again.  Stays are cut at full hours, so the hours of a busy badge are shared
out among tasks, and each task sweeps over its hours in order of time with only
the running stays in memory.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.exposure import stay_pieces

PERIOD = "staff_key long, location_key long, from_time timestamp_ntz, to_time timestamp_ntz"


def settled_periods(stays: Iterable[tuple]) -> Iterator[tuple]:
    """``(person, place, begin, end)`` without overlaps, in order of time for each person and hour.

    ``stays`` are ``(person, hour, begin, end, rank, key, place)``, sorted.  Of the running stays, the one with the greatest rank and key counts.
    """
    running, group, now = [], None, None

    def until(moment):
        nonlocal now
        while running and (moment is None or now < moment):
            _, _, end, place = running[0]
            if end <= now:
                heapq.heappop(running)
                continue
            stop = end if moment is None else min(end, moment)
            yield group[0], place, now, stop
            now = stop

    for person, hour, begin, end, rank, key, place in stays:
        if (person, hour) != group:
            yield from until(None)
            running, group = [], (person, hour)
        else:
            yield from until(begin)
        now = begin
        heapq.heappush(running, (-rank, -key, end, place))
    yield from until(None)


def _period_batches(batches: Iterator[pa.RecordBatch], size: int = 50_000) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.cast(pa.int64()).to_pylist() for column in batch.columns)))
    types = [pa.int64(), pa.int64(), pa.timestamp("us"), pa.timestamp("us")]
    names = ["staff_key", "location_key", "from_time", "to_time"]
    found = []

    def batch():
        return pa.RecordBatch.from_arrays([pa.array(values, pa.int64()).cast(kind) for values, kind in zip(zip(*found), types)], names)

    for period in settled_periods(rows):
        found.append(period)
        if len(found) == size:
            yield batch()
            found = []
    if found:
        yield batch()


def staff_timeline(fact: DataFrame) -> DataFrame:
    """The longest unbroken periods of each identified person in one location:
    ``staff_key, location_key, from_time, to_time`` (not included).

    ``fact`` is the current fact.  Of stays that started together, the one with the greatest ``fact_key`` counts.
    """
    pieces = stay_pieces(fact, carry=("event_time", "fact_key"))
    columns = ["staff_key", "hour", "from_time", "to_time", "event_time", "fact_key", "location_key"]
    ordered = pieces.select(*columns).repartition("staff_key", "hour").sortWithinPartitions(*columns)
    periods = ordered.mapInArrow(_period_batches, PERIOD)
    person = Window.partitionBy("staff_key").orderBy("from_time")
    goes_on = (F.lag("to_time").over(person) == F.col("from_time")) & (F.lag("location_key").over(person) == F.col("location_key"))
    starts = periods.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    numbered = starts.withColumn("period", F.sum("starts").over(person.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = numbered.groupBy("staff_key", "period").agg(
        F.min("location_key").alias("location_key"), F.min("from_time").alias("from_time"), F.max("to_time").alias("to_time")
    )
    return merged.drop("period")
