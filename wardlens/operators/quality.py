"""Data-quality checks of the fact feed and the effective-dated dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import (
    SECONDS_PER_DAY,
    date_key_of,
    date_of_key,
    time_key_of,
)


def _known_keys(dim: DataFrame, key: str, flag: str) -> DataFrame:
    return dim.select(key).distinct().withColumn(flag, F.lit(True))


def reject_reasons(raw: DataFrame, locations: DataFrame, detail_desc: DataFrame) -> DataFrame:
    """Every raw row with the sorted names of the rules it fails (``reasons``,
    empty when it passes all).

    Dimension membership is a left join to the distinct dimension keys, which
    Spark broadcasts when small and shuffles otherwise.
    """
    duration = F.col("in_room_duration")
    checked = raw.join(_known_keys(locations, "location_key", "_loc_ok"), "location_key", "left").join(
        _known_keys(detail_desc, "detail_desc_key", "_desc_ok"), "detail_desc_key", "left"
    )
    key_mismatch = (F.col("date_key") != date_key_of("event_time")) | (
        (F.col("time_key") != -1) & (F.col("time_key") != time_key_of("event_time"))
    )
    rules = [
        ("bad_duration", duration.isNull() | (duration <= 0) | (duration >= SECONDS_PER_DAY)),
        ("key_mismatch", key_mismatch),
        ("no_person_or_role", F.col("staff_key").isNull() & F.col("service_level_key").isNull()),
        ("unknown_activity", F.col("_desc_ok").isNull()),
        ("unknown_location", F.col("_loc_ok").isNull()),
        ("unknown_time", F.col("time_key") == -1),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    reasons = F.array_sort(F.filter(flags, lambda x: x.isNotNull()))
    return checked.withColumn("reasons", reasons).drop("_loc_ok", "_desc_ok")


def fact_rejects(raw: DataFrame, locations: DataFrame, detail_desc: DataFrame) -> DataFrame:
    """Raw rows failing at least one rule: ``fact_key, loaded_at, reasons``."""
    checked = reject_reasons(raw, locations, detail_desc)
    return checked.filter(F.size("reasons") > 0).select("fact_key", "loaded_at", "reasons")


def fact_daily_quality(raw: DataFrame) -> DataFrame:
    """Daily profile of the raw feed: repeats, corrections, missing values,
    bad durations and late loads."""
    duration = F.col("in_room_duration")
    row_counts = raw.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(F.col("staff_key").isNull(), 1)).alias("null_staff"),
        F.count(F.when(duration.isNull(), 1)).alias("null_duration"),
        F.count(F.when(duration <= 0, 1)).alias("nonpositive_duration"),
        F.count(F.when(duration >= SECONDS_PER_DAY, 1)).alias("over_a_day"),
        F.count(F.when(~F.coalesce(F.col("complete"), F.lit(False)), 1)).alias("incomplete"),
        F.count(F.when(F.col("time_key") == -1, 1)).alias("unknown_time"),
        F.count(
            F.when(F.col("loaded_at") >= F.timestamp_add("DAY", F.lit(1), F.col("event_time")), 1)
        ).alias("late_rows"),
    )
    versions = (
        raw.distinct()
        .groupBy("date_key", "fact_key")
        .agg(F.count(F.lit(1)).alias("_versions"))
        .groupBy("date_key")
        .agg(
            F.sum("_versions").alias("_distinct_rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count(F.when(F.col("_versions") > 1, 1)).alias("corrected_keys"),
        )
    )
    joined = row_counts.join(versions, "date_key")
    return joined.select(
        "date_key",
        "raw_rows",
        "distinct_keys",
        (F.col("raw_rows") - F.col("_distinct_rows")).alias("exact_repeats"),
        "corrected_keys",
        "null_staff",
        "null_duration",
        "nonpositive_duration",
        "over_a_day",
        "incomplete",
        "unknown_time",
        "late_rows",
    )


def orphan_dimension_keys(
    current: DataFrame,
    locations: DataFrame,
    staff: DataFrame,
    service_levels: DataFrame,
    detail_desc: DataFrame,
) -> DataFrame:
    """Fact key values without any row in their dimension, with row counts."""
    checks = [
        ("location_key", locations),
        ("staff_key", staff),
        ("service_level_key", service_levels),
        ("detail_desc_key", detail_desc),
    ]
    parts = []
    for column, dim in checks:
        counts = current.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
        orphans = counts.join(dim.select(column).distinct(), column, "left_anti")
        parts.append(
            orphans.select(F.lit(column).alias("column_name"), F.col(column).alias("key_value"), "n_rows")
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def date_time_key_check(current: DataFrame) -> DataFrame:
    """Current segments whose date or time key disagrees with their event time."""
    checked = current.select(
        "fact_key",
        "event_time",
        "date_key",
        "time_key",
        date_key_of("event_time").alias("expected_date_key"),
        time_key_of("event_time").alias("expected_time_key"),
    )
    return checked.filter(
        (F.col("date_key") != F.col("expected_date_key")) | (F.col("time_key") != F.col("expected_time_key"))
    )


def restatement_days(raw: DataFrame) -> DataFrame:
    """Per load day, the earlier event days that received rows."""
    dated = raw.select(
        F.to_date("loaded_at").alias("load_day"), "date_key", date_of_key("date_key").alias("_event_day"), "fact_key"
    )
    late = dated.filter(F.col("load_day") > F.col("_event_day"))
    return late.groupBy("load_day", "date_key").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("fact_key").alias("n_keys")
    )


def version_overlaps(dim: DataFrame, key: str, table_name: str) -> DataFrame:
    """Pairs of versions of one key whose half-open periods overlap.

    An equi-join on the key: a type-2 dimension holds few versions per key.
    """
    a = dim.select(F.col(key).alias("key_value"), F.col("valid_from").alias("valid_from_a"), F.col("valid_to").alias("valid_to_a"))
    b = dim.select(F.col(key).alias("key_value"), F.col("valid_from").alias("valid_from_b"), F.col("valid_to").alias("valid_to_b"))
    pairs = a.join(b, "key_value").filter(F.col("valid_from_a") < F.col("valid_from_b"))
    overlapping = pairs.filter(
        (F.col("valid_to_a").isNull() | (F.col("valid_from_b") < F.col("valid_to_a")))
        & (F.col("valid_to_b").isNull() | (F.col("valid_from_a") < F.col("valid_to_b")))
    )
    return overlapping.select(
        F.lit(table_name).alias("table_name"),
        "key_value",
        "valid_from_a",
        "valid_from_b",
        "valid_to_a",
        "valid_to_b",
    ).distinct()


def dimension_version_overlaps(zones: DataFrame, locations: DataFrame, staff: DataFrame) -> DataFrame:
    return (
        version_overlaps(zones, "zone_key", "dim_zone")
        .unionByName(version_overlaps(locations, "location_key", "dim_location"))
        .unionByName(version_overlaps(staff, "staff_key", "dim_staff"))
    )
