"""The visit forecast against plain arithmetic, and against repeating the last week."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardlens import jobs
from wardlens.plans.forecast import HALF_LIFE, PRIOR_DAYS, forecast_visits, unit_visit_forecast

HISTORY = "day date, facility_key long, unit string, hour_of_day int, visits long"
MONDAY = dt.date(2024, 1, 1)


def test_forecast_is_the_weighted_mean(spark, tmp_path):
    """Visits made up for the test; those from the first forecast day on don't change the forecast."""
    first = MONDAY + dt.timedelta(days=21)
    rows = [(MONDAY, 1, "A", 8, 4), (MONDAY + dt.timedelta(days=7), 1, "A", 8, 2), (MONDAY + dt.timedelta(days=9), 1, "A", 8, 5)]
    later = [(first, 1, "A", 8, 50), (first, 1, "B", 8, 50)]
    weights = {day: 0.5 ** ((21 - day) / HALF_LIFE) for day in range(21)}
    seen = {0: 4, 7: 2, 9: 5}
    usual = sum(weights[day] * n for day, n in seen.items()) / sum(weights.values())

    def expected(weekday):
        same = [day for day in range(21) if day % 7 == weekday]
        return (sum(weights[day] * seen.get(day, 0) for day in same) + PRIOR_DAYS * usual) / (sum(weights[day] for day in same) + PRIOR_DAYS)

    found = unit_visit_forecast(spark.createDataFrame(rows + later, HISTORY), first, first, f"{tmp_path}/next").collect()
    assert len(found) == 14 * 24 and {r.unit for r in found} == {"A"}
    for row in found:
        assert row.forecast_visits == pytest.approx(expected((row.day - first).days % 7) if row.hour_of_day == 8 else 0)
        assert row.actual_visits == (50 if (row.day, row.hour_of_day) == (first, 8) else 0)
    written = spark.read.parquet(f"{tmp_path}/next")
    assert written.count() == 2 * 14 * 24 and written.agg(F.min("day")).first()[0] == first + dt.timedelta(days=1)


def test_forecast_without_history(spark):
    assert forecast_visits(spark.createDataFrame([], HISTORY), MONDAY).count() == 0


def test_forecast_beats_repeating_the_last_week(spark, sf001):
    found = jobs.unit_visit_forecast(spark, sf001).cache()
    counts = jobs.forecast.unit_hour_visits
    wh = jobs.open_warehouse(spark, sf001)
    cell = ["facility_key", "unit", "hour_of_day"]
    history = counts(jobs._qualifying(wh), wh.dim_zone, wh.dim_zone_location)
    last_week = history.where(F.col("day").between(dt.date(2026, 3, 11), dt.date(2026, 3, 17)))
    last_week = last_week.select(*cell, F.weekday("day").alias("weekday"), F.col("visits").alias("repeated"))
    both = found.withColumn("weekday", F.weekday("day")).join(last_week, [*cell, "weekday"], "left").fillna(0, ["repeated"])
    error = lambda name: F.avg(F.pow(F.col(name) - F.col("actual_visits"), 2))
    ours, repeated = both.agg(error("forecast_visits"), error("repeated")).first()
    assert found.where("forecast_visits IS NULL OR forecast_visits < 0").isEmpty()
    assert ours <= 0.75 * repeated, (ours, repeated)
