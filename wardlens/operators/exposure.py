"""Exposure tracing: who met an exposed person, when, and over how many links.

Exposure only moves forward in time: a meeting counts from the moment when one
of the two is exposed.  All stays are cut at full hours, so one room and hour is
a small piece of work however busy the room is over months.  Each pass finds,
for every stay, the first moment at which an exposed person is in the room, by
running maxima and minima over the sorted piece instead of pairs of stays.
Passes go on until nobody is exposed earlier than before.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.sources.storage import cut_lineage

PLACE = ("location_key", "hour")


def stay_pieces(fact: DataFrame, since: dt.datetime | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Stays of identified people, after ``since`` if given, cut at full hours:
    ``staff_key, location_key, hour, from_time, to_time`` and the columns of ``fact`` to ``carry``."""
    stays = fact.where("staff_key > 0 AND location_key > 0 AND in_room_duration > 0").select(
        "staff_key",
        "location_key",
        F.greatest("event_time", F.lit(since).cast("timestamp_ntz")).alias("begin"),
        F.timestamp_add("SECOND", "in_room_duration", "event_time").alias("end"),
        *carry,
    )
    hour = F.explode(F.sequence(F.date_trunc("HOUR", "begin").cast("timestamp_ntz"), F.col("end"), F.expr("INTERVAL 1 HOUR"))).alias("hour")
    pieces = stays.where("begin < end").select("*", hour).where("hour < end")
    return pieces.select(
        "staff_key",
        *PLACE,
        F.greatest("begin", "hour").alias("from_time"),
        F.least("end", F.timestamp_add("HOUR", F.lit(1), "hour")).alias("to_time"),
        *carry,
    )


def first_meetings(pieces: DataFrame, exposed: DataFrame) -> DataFrame:
    """For each person, the first moment in a room together with an exposed one: ``staff_key, met_at``.

    ``exposed`` has ``staff_key`` and ``exposed_at``.  An exposed person also
    meets themself, but never before they are exposed.
    """
    start = F.greatest("from_time", "exposed_at")
    marked = pieces.join(F.broadcast(exposed), "staff_key", "left").withColumn("spreads_from", F.when(F.col("exposed_at") < F.col("to_time"), start))
    stay = F.struct(F.col("from_time").alias("at"), F.lit(1).alias("is_stay"))
    spread = F.struct(F.col("spreads_from").alias("at"), F.lit(0).alias("is_stay"))
    # Dealt out by place before each stay becomes two events.
    events = marked.repartition(*PLACE).select("staff_key", *PLACE, "to_time", F.explode(F.array_compact(F.array(stay, F.when(F.col("spreads_from").isNotNull(), spread)))).alias("event"))
    events = events.select("staff_key", *PLACE, "to_time", "event.*")
    spreading = F.col("is_stay") == 0
    so_far = Window.partitionBy(*PLACE).orderBy("at", "is_stay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy(*PLACE).orderBy(F.desc("at"), F.desc("is_stay")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = events.withColumn("present_until", F.max(F.when(spreading, F.col("to_time"))).over(so_far))
    events = events.withColumn("next_from", F.min(F.when(spreading, F.col("at"))).over(later))
    met = F.when(F.col("present_until") > F.col("at"), F.col("at")).when(F.col("next_from") < F.col("to_time"), F.col("next_from"))
    return events.where("is_stay = 1").groupBy("staff_key").agg(F.min(met).alias("met_at")).where("met_at IS NOT NULL")


def exposure_times(pieces: DataFrame, staff_key: int, since: dt.datetime) -> DataFrame:
    """When each person is exposed, from one person who is since ``since``: ``staff_key, exposed_at``."""
    source = pieces.sparkSession.createDataFrame([(staff_key, since)], "staff_key long, exposed_at timestamp_ntz")
    exposed = source
    while True:
        met = first_meetings(pieces, exposed).join(exposed, "staff_key", "left")
        earlier = cut_lineage(met.where("exposed_at IS NULL OR met_at < exposed_at").select("staff_key", F.col("met_at").alias("exposed_at")))
        if earlier.isEmpty():
            return exposed
        exposed = cut_lineage(exposed.join(earlier, "staff_key", "left_anti").union(earlier))


def trace_exposure(fact: DataFrame, staff_key: int, since: dt.datetime) -> DataFrame:
    """Everyone exposed through shared rooms: ``staff_key, exposed_at, generation``.

    ``fact`` is the current fact.  A stay ends just before its duration is
    over.  The first person has generation 0 and always a row.  Anyone else is one
    generation after the lowest one among the exposed people who were with
    them at ``exposed_at``, including those exposed at that very moment.
    """
    pieces = cut_lineage(stay_pieces(fact, since))
    exposed = exposure_times(pieces, staff_key, since)
    there = pieces.join(F.broadcast(exposed), "staff_key")
    arrived = there.where("exposed_at >= from_time AND exposed_at < to_time").select("staff_key", *PLACE, F.col("exposed_at").alias("moment"))
    sources = there.select(F.col("staff_key").alias("source"), *PLACE, "from_time", "to_time", "exposed_at")
    links = arrived.join(sources, list(PLACE)).where("source != staff_key AND exposed_at <= moment AND from_time <= moment AND moment < to_time")
    links = cut_lineage(links.select("source", "staff_key").distinct())
    reached = newest = exposed.where(F.col("staff_key") == staff_key).select("staff_key", F.lit(0).alias("generation"))
    while not newest.isEmpty():
        following = links.join(newest.select(F.col("staff_key").alias("source"), "generation"), "source").select("staff_key", (F.col("generation") + 1).alias("generation"))
        newest = cut_lineage(following.distinct().join(reached, "staff_key", "left_anti"))
        reached = reached.union(newest)
    return exposed.join(reached, "staff_key").select("staff_key", "exposed_at", "generation")
