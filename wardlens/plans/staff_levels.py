"""How many staff are in each unit at once, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.dimensions import location_units_by_day
from wardlens.operators.exposure import stay_pieces

UNIT = ("day", "facility_key", "unit")
HOUR_MICROSECONDS = 3_600_000_000


def unit_staff_levels_by_hour(fact: DataFrame, zones: DataFrame, bridge: DataFrame) -> DataFrame:
    """The fewest, the most and the average number of identified people in each unit and hour.

    ``fact`` is the current fact.  A person in several rooms of a unit counts
    once.  Every unit has all 24 hours of each day on which anyone was there.
    """
    pieces = stay_pieces(fact).withColumn("day", F.to_date("hour"))
    units = location_units_by_day(pieces.select("location_key", "day").distinct(), zones, bridge)
    there = pieces.join(units, ["location_key", "day"]).select(*UNIT, "hour", "staff_key", "from_time", "to_time")
    person = Window.partitionBy(*UNIT, "hour", "staff_key").orderBy("from_time", "to_time")
    before = F.max("to_time").over(person.rowsBetween(Window.unboundedPreceding, -1))
    # Only what a stay adds to the person's earlier ones counts.
    added = there.withColumn("from_time", F.greatest("from_time", before)).where("from_time < to_time")
    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("by"))
    changes = added.select(*UNIT, "hour", F.explode(F.array(change("from_time", 1), change("to_time", -1), change("hour", 0))).alias("change"))
    changes = changes.groupBy(*UNIT, "hour", F.col("change.at").alias("at")).agg(F.sum("change.by").alias("by"))
    moments = Window.partitionBy(*UNIT, "hour").orderBy("at")
    hour_end = F.timestamp_add("HOUR", F.lit(1), "hour")
    levels = changes.select(
        *UNIT,
        F.hour("hour").alias("hour_of_day"),
        F.sum("by").over(moments.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("level"),
        F.timestamp_diff("MICROSECOND", "at", F.coalesce(F.lead("at").over(moments), hour_end)).alias("lasts"),
    )
    hours = levels.where("lasts > 0").groupBy(*UNIT, "hour_of_day").agg(
        F.min("level").alias("least_staff"),
        F.max("level").alias("most_staff"),
        (F.sum(F.col("level") * F.col("lasts")) / HOUR_MICROSECONDS).alias("average_staff"),
    )
    days = hours.select(*UNIT).distinct().select(*UNIT, F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
    return days.join(hours, [*UNIT, "hour_of_day"], "left").fillna(0, ["least_staff", "most_staff", "average_staff"])
