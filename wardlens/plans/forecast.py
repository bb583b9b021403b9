"""Visits per unit and hour in the coming two weeks, to plan staffing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import date_of_key
from wardlens.plans.analytics import visit_units
from wardlens.sources.storage import cut_lineage

UNIT = ("facility_key", "unit")
DAYS = 14

#: After so many days a day counts half, so units that open, close or change their name are followed.
HALF_LIFE = 21

#: The unit's average over all weekdays counts as much as this many recent days of the forecast's own weekday.
PRIOR_DAYS = 3


def unit_hour_visits(qualifying: DataFrame, zones: DataFrame, bridge: DataFrame) -> DataFrame:
    """Qualifying visits by the day and hour in which they start: ``day, facility_key, unit, hour_of_day, visits``."""
    cells = qualifying.where(F.col("hour_of_day").between(0, 23)).groupBy("date_key", "location_key", "hour_of_day").agg(F.count("*").alias("visits"))
    in_units = cells.join(visit_units(cells, zones, bridge), ["location_key", "date_key"])
    return in_units.groupBy(date_of_key("date_key").alias("day"), *UNIT, "hour_of_day").agg(F.sum("visits").alias("visits"))


def forecast_visits(history: DataFrame, first_day: dt.date, days: int = DAYS) -> DataFrame:
    """Expected visits for ``days`` days from ``first_day``, from the days of ``history`` before it.

    Returns ``day, facility_key, unit, hour_of_day, forecast_visits`` for all
    hours of every unit that had a visit before.  The forecast is a mean over
    the same weekday and hour, in which recent days weigh more; days without visits count as 0.
    """
    first = F.lit(first_day)
    weight = lambda day: F.pow(F.lit(0.5), F.date_diff(first, day) / HALF_LIFE)
    past = history.where(F.col("day") < first).withColumn("weighted", F.col("visits") * weight(F.col("day")))
    calendar = past.agg(F.min("day").alias("begin")).where("begin IS NOT NULL").select(F.explode(F.sequence("begin", F.date_sub(first, 1))).alias("day"))
    weights = calendar.groupBy(F.weekday("day").alias("weekday")).agg(F.sum(weight(F.col("day"))).alias("weight"))
    total = calendar.agg(F.sum(weight(F.col("day"))).alias("total_weight"))
    same_day = past.groupBy(*UNIT, "hour_of_day", F.weekday("day").alias("weekday")).agg(F.sum("weighted").alias("on_weekday"))
    any_day = past.groupBy(*UNIT, "hour_of_day").agg(F.sum("weighted").alias("on_any_day"))
    ahead = F.explode(F.sequence(first, F.date_add(first, days - 1))).alias("day")
    cells = past.select(*UNIT).distinct().select(*UNIT, F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day")).select("*", ahead)
    cells = cells.withColumn("weekday", F.weekday("day")).join(same_day, [*UNIT, "hour_of_day", "weekday"], "left")
    cells = cells.join(any_day, [*UNIT, "hour_of_day"], "left").join(F.broadcast(weights), "weekday", "left")
    known = lambda name: F.coalesce(name, F.lit(0.0))
    usual = known("on_any_day") / total.select("total_weight").scalar()
    expected = (known("on_weekday") + PRIOR_DAYS * usual) / (known("weight") + PRIOR_DAYS)
    return cells.select("day", *UNIT, "hour_of_day", expected.alias("forecast_visits"))


def unit_visit_forecast(history: DataFrame, first_day: dt.date, last_day: dt.date | None, path: str) -> DataFrame:
    """Compare a forecast for the two weeks from ``first_day`` with what came, next to a new forecast.

    ``history`` comes from :func:`unit_hour_visits`.  The forecast for the two
    weeks after ``last_day``, learned from all days, is written to ``path``; without a last day there is none.
    """
    history = cut_lineage(history)
    if last_day is not None:
        forecast_visits(history, last_day + dt.timedelta(days=1)).write.parquet(path)
    cell = ["day", *UNIT, "hour_of_day"]
    compared = forecast_visits(history, first_day).join(history, cell, "left")
    return compared.select(*cell, F.coalesce("visits", F.lit(0)).alias("actual_visits"), "forecast_visits")
