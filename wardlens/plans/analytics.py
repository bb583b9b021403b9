"""Analytics over stitched visits and segments, for every day of the fact.

All functions take the current fact (or visits derived from it) and return
aggregated DataFrames.  Visits are pre-aggregated to (day, location) before
being joined to units, so the unit lookup joins a table bounded by bed-days
rather than by visits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.columns import date_of_key, floor_to_day, name_key, start_second, trimmed_upper
from wardlens.operators.dimensions import location_units_by_day, real_beds
from wardlens.operators.stitching import (
    DAY_GROUP,
    VISIT_COLUMNS,
    link_test,
    segment_window,
    stitchable_segments,
    with_bounds,
)

QUALIFYING_SECONDS = 120
HISTOGRAM_BOUNDS = (0, 30, 60, 120, 300, 600, 1800, 3600)


def qualifying_visits(visits: DataFrame, dim_time: DataFrame, min_duration: int = QUALIFYING_SECONDS) -> DataFrame:
    """Visits of at least ``min_duration`` s with the clock hour of their start
    (-1 for the unknown key, NULL when the time dimension lacks the key)."""
    hours = F.broadcast(
        dim_time.select(
            F.col("time_key").alias("start_time_key"), F.col("hour_of_day").cast("int").alias("hour_of_day")
        )
    )
    kept = visits.filter(F.col("duration") >= min_duration)
    return kept.join(hours, "start_time_key", "left").select(*VISIT_COLUMNS, "hour_of_day")


def visit_units(day_locations: DataFrame, wh_zones: DataFrame, wh_bridge: DataFrame) -> DataFrame:
    """Units of (location_key, date_key) pairs, valid at midnight of the day."""
    days = day_locations.select("location_key", "date_key").distinct().withColumn("day", date_of_key("date_key"))
    units = location_units_by_day(days, wh_zones, wh_bridge, day_col="day")
    return units.join(days, ["location_key", "day"]).select("location_key", "date_key", "facility_key", "unit")


def staff_daily_visit_totals(visits: DataFrame) -> DataFrame:
    """Per identified person and day: visits, qualifying visits, seconds in
    rooms and rooms visited."""
    return (
        visits.filter(F.col("staff_key") > 0)
        .groupBy("date_key", "staff_key")
        .agg(
            F.count(F.lit(1)).alias("n_visits"),
            F.count(F.when(F.col("duration") >= QUALIFYING_SECONDS, 1)).alias("n_qualifying"),
            F.sum("duration").cast("long").alias("total_seconds"),
            F.count_distinct("location_key").alias("n_locations"),
        )
    )


def bed_daily_occupancy(qualifying: DataFrame) -> DataFrame:
    """Per location and day: qualifying visits, distinct people, time in room
    and the hour with most visit starts (ties to the earliest hour)."""
    totals = qualifying.groupBy("date_key", "location_key").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.count_distinct(F.when(F.col("staff_key") > 0, F.col("staff_key"))).alias("n_staff"),
        F.sum("duration").cast("long").alias("in_room_seconds"),
    )
    per_hour = (
        qualifying.filter(F.col("hour_of_day").between(0, 23))
        .groupBy("date_key", "location_key", "hour_of_day")
        .agg(F.count(F.lit(1)).alias("_starts"))
    )
    busiest = per_hour.groupBy("date_key", "location_key").agg(
        F.max(F.struct(F.col("_starts"), (-F.col("hour_of_day")).alias("_neg_hour"))).alias("_best")
    )
    return totals.join(busiest, ["date_key", "location_key"], "left").select(
        "date_key",
        "location_key",
        "n_visits",
        "n_staff",
        "in_room_seconds",
        (-F.col("_best._neg_hour")).cast("int").alias("busiest_hour"),
    )


def unit_hour_profile(qualifying: DataFrame, fact: DataFrame, zones: DataFrame, bridge: DataFrame) -> DataFrame:
    """Average qualifying visits per day for each unit and hour of day."""
    per_cell = (
        qualifying.filter(F.col("hour_of_day").between(0, 23))
        .groupBy("date_key", "location_key", "hour_of_day")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    units = visit_units(per_cell, zones, bridge)
    n_days = fact.select(F.count_distinct("date_key")).scalar()
    profile = (
        per_cell.join(units, ["location_key", "date_key"])
        .groupBy("facility_key", "unit", "hour_of_day")
        .agg(F.sum("_n").alias("n_visits"))
    )
    return profile.select(
        "facility_key", "unit", "hour_of_day", "n_visits", (F.col("n_visits") / n_days).alias("visits_per_day")
    )


def role_names(service_levels: DataFrame) -> DataFrame:
    """Reporting role name of every service level key, whatever its validity."""
    return service_levels.select("service_level_key", trimmed_upper("service_level_name").alias("role"))


def visit_roles(visits: DataFrame, service_levels: DataFrame) -> DataFrame:
    return visits.join(role_names(service_levels), "service_level_key", "left")


def visit_duration_histogram(visits: DataFrame, service_levels: DataFrame) -> DataFrame:
    """Visits per role and duration bucket."""
    expr = F.lit(None).cast("int")
    for lower in HISTOGRAM_BOUNDS:
        expr = F.when(F.col("duration") >= lower, F.lit(lower)).otherwise(expr)
    return (
        visit_roles(visits, service_levels)
        .withColumn("bucket_lower", expr.cast("int"))
        .groupBy("role", "bucket_lower")
        .agg(F.count(F.lit(1)).alias("n_visits"))
    )


def visit_duration_quantiles(visits: DataFrame, service_levels: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile visit duration per role.

    ``percentile_approx`` keeps a bounded summary per role (rank error about
    ``1 / accuracy``) instead of sorting each role's visits.
    """
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    per_role = visit_roles(visits, service_levels).groupBy("role").agg(
        F.count(F.lit(1)).alias("n_visits"), q.alias("_q")
    )
    return per_role.select(
        "role",
        "n_visits",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def staff_room_sequence(qualifying: DataFrame) -> DataFrame:
    """Each person's qualifying visits of a day in order, with the idle time
    since the previous visit ended."""
    rows = qualifying.filter((F.col("staff_key") > 0) & (F.col("start_time_key") >= 0)).withColumn(
        "_s", start_second("start_time_key")
    )
    w = Window.partitionBy("staff_key", "date_key").orderBy("_s", "first_fact_key")
    previous_end = F.lag(F.col("_s") + F.col("duration")).over(w)
    return rows.select(
        "staff_key",
        "date_key",
        F.row_number().over(w).cast("int").alias("visit_no"),
        "location_key",
        "start_time_key",
        "duration",
        (F.col("_s") - previous_end).cast("long").alias("idle_seconds"),
    )


def unknown_user_share(fact: DataFrame, zones: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per unit and day, the share of segments recorded by role badges only."""
    segs = stitchable_segments(fact)
    role_only = (F.col("staff_key") == 0) & (F.col("service_level_key") > 0)
    per_bed = segs.groupBy("date_key", "location_key").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(role_only, 1)).alias("_r")
    )
    units = visit_units(per_bed, zones, bridge)
    per_unit = (
        per_bed.join(units, ["location_key", "date_key"])
        .groupBy("date_key", "facility_key", "unit")
        .agg(F.sum("_n").alias("n_segments"), F.sum("_r").alias("n_role_only"))
    )
    return per_unit.withColumn("role_only_share", F.col("n_role_only") / F.col("n_segments"))


def distinct_staff_per_unit_day(fact: DataFrame, zones: DataFrame, bridge: DataFrame, approximate: bool = True) -> DataFrame:
    """Distinct identified people per unit and day.

    People are first made distinct per (day, location); the approximate form
    then merges HyperLogLog sketches per unit instead of shuffling people.
    """
    people = (
        fact.filter((F.col("staff_key") > 0) & (F.col("in_room_duration") > 0))
        .select("date_key", "location_key", "staff_key")
        .distinct()
    )
    units = visit_units(people, zones, bridge)
    linked = people.join(units, ["location_key", "date_key"])
    counter = _approx_distinct("staff_key") if approximate else F.count_distinct("staff_key")
    return linked.groupBy("date_key", "facility_key", "unit").agg(counter.alias("approx_staff"))


def _approx_distinct(column: str):
    """HyperLogLog distinct count; small counts come out exact."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), 21)).cast("long")


def approx_hourly_distinct_starts(qualifying: DataFrame) -> DataFrame:
    """Approximate distinct visit starts per location, day and hour (0-23)."""
    rows = qualifying.filter(F.col("hour_of_day").between(0, 23))
    return rows.groupBy("date_key", "location_key", "hour_of_day").agg(
        _approx_distinct("start_time_key").alias("approx_starts")
    )


def hourly_start_counts(qualifying: DataFrame) -> DataFrame:
    """Exact distinct visit starts per location, day and hour (0-23)."""
    rows = qualifying.filter(F.col("hour_of_day").between(0, 23))
    return rows.groupBy("date_key", "location_key", "hour_of_day").agg(
        F.count_distinct("start_time_key").alias("num_of_staff")
    )


def top_busy_beds_per_unit(
    qualifying: DataFrame, locations: DataFrame, zones: DataFrame, bridge: DataFrame, top: int = 5
) -> DataFrame:
    """The ``top`` real beds of each unit by qualifying visits over the span."""
    beds = real_beds(locations).select("location_key").distinct()
    per_bed_day = qualifying.groupBy("date_key", "location_key").agg(F.count(F.lit(1)).alias("_n"))
    per_bed_day = per_bed_day.join(beds, "location_key", "left_semi")
    units = visit_units(per_bed_day, zones, bridge)
    per_unit_bed = (
        per_bed_day.join(units, ["location_key", "date_key"])
        .groupBy("facility_key", "unit", "location_key")
        .agg(F.sum("_n").alias("n_visits"))
    )
    w = Window.partitionBy("facility_key", "unit").orderBy(F.col("n_visits").desc(), "location_key")
    ranked = per_unit_bed.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
    return ranked.select("facility_key", "unit", "rank", "location_key", "n_visits")


def visit_gap_sensitivity(fact: DataFrame, zones: DataFrame, bridge: DataFrame, gaps: Sequence[int] = (5, 10, 20, 30)) -> DataFrame:
    """Visit counts and lengths per unit for several merge gaps.

    One sort serves every gap: the link test is evaluated per gap on the same
    ordered window, each gap gets its running visit number, and the segments
    are then exploded into (gap, visit) keys for a single aggregate.
    """
    w = segment_window(DAY_GROUP)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segs = with_bounds(stitchable_segments(fact)).select(
        *DAY_GROUP,
        "service_level_key",
        "in_room_duration",
        "_s",
        "fact_key",
        F.lag("staff_key").over(w).alias("_ps"),
        F.lag("service_level_key").over(w).alias("_pr"),
        F.lag("_e").over(w).alias("_pe"),
    )
    flags = [
        link_test(F.col("_ps"), F.col("_pr"), F.col("_pe"), g, True).alias(f"_l{g}") for g in gaps
    ]
    segs = segs.select("*", *flags)
    numbered = segs.select(
        *DAY_GROUP,
        "in_room_duration",
        *[F.sum(F.when(F.col(f"_l{g}"), 0).otherwise(1)).over(running).alias(f"_v{g}") for g in gaps],
    )
    exploded = numbered.select(
        *DAY_GROUP,
        "in_room_duration",
        F.explode(F.array(*[F.struct(F.lit(g).alias("gap"), F.col(f"_v{g}").alias("visit_no")) for g in gaps])).alias(
            "_gv"
        ),
    ).select(*DAY_GROUP, "in_room_duration", "_gv.gap", "_gv.visit_no")
    visits = exploded.groupBy(*DAY_GROUP, "gap", "visit_no").agg(F.sum("in_room_duration").alias("duration"))
    per_bed = visits.groupBy("gap", "date_key", "location_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("duration") >= QUALIFYING_SECONDS, 1)).alias("_q"),
        F.sum("duration").alias("_t"),
    )
    units = visit_units(per_bed, zones, bridge)
    per_unit = per_bed.join(units, ["location_key", "date_key"], "left")
    return per_unit.groupBy("gap", "facility_key", "unit").agg(
        F.sum("_n").alias("n_visits"),
        F.sum("_q").alias("n_qualifying"),
        F.sum("_t").cast("long").alias("total_seconds"),
    ).select(F.col("gap").cast("int").alias("gap"), "facility_key", "unit", "n_visits", "n_qualifying", "total_seconds")


def summary_totals(fact: DataFrame) -> DataFrame:
    """Per badge encounter (summary id): events, span, places, in-room time."""
    from wardlens.plans.reports import attributed

    rows = fact.filter(F.col("summary_id").isNotNull())
    return rows.groupBy("summary_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count_distinct("location_key").alias("n_locations"),
        F.coalesce(F.sum(F.when(F.col("in_room_duration") > 0, F.col("in_room_duration"))), F.lit(0))
        .cast("long")
        .alias("in_room_seconds"),
        F.max(attributed(rows)).alias("attributed"),
    )


def top_busy_locations(busy_counts: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` locations with the most attributed events (a distributed
    top-k: each task keeps its best rows before the final merge)."""
    ranked = busy_counts.orderBy(F.col("n_events").desc(), "location_key").limit(top)
    return ranked.select("location_key", F.col("n_events").alias("approx_events"))


def _day_range(df: DataFrame, lo: str, hi: str, first_day, last_day):
    """Days from ``lo`` to ``hi`` (dates), clipped to [first_day, last_day]."""
    start = F.greatest(F.col(lo), first_day)
    stop = F.least(F.col(hi), last_day)
    return F.when(start <= stop, F.sequence(start, stop, F.expr("INTERVAL 1 DAY")))


def _valid_days(df: DataFrame, first_day, last_day) -> DataFrame:
    """Each row once per day (midnight) at which it is valid, within the span.

    As everywhere, a row with a NULL bound is never valid.
    """
    df = df.filter(F.col("valid_from").isNotNull() & F.col("valid_to").isNotNull())
    days = _day_range(
        df.withColumn("_lo", F.to_date("valid_from")).withColumn("_hi", F.to_date("valid_to")),
        "_lo",
        "_hi",
        first_day,
        last_day,
    )
    return (
        df.withColumn("_lo", F.to_date("valid_from"))
        .withColumn("_hi", F.to_date("valid_to"))
        .select("*", F.explode(days).alias("day"))
        .drop("_lo", "_hi")
    )


def _span(fact: DataFrame):
    bounds = fact.select(F.min("date_key").alias("lo"), F.max("date_key").alias("hi"))
    return (
        bounds.select(date_of_key("lo")).scalar(),
        bounds.select(date_of_key("hi")).scalar(),
    )


def staff_roles_by_day(fact: DataFrame, assignments: DataFrame, service_levels: DataFrame) -> DataFrame:
    """Which roles each person holds at midnight of every day of the span.

    Each assignment and role row is expanded into the days it is valid
    (within the span) and the two are equi-joined on (role, day): no
    calendar-by-row product is formed.
    """
    first_day, last_day = _span(fact)
    held = _valid_days(assignments.filter(F.col("staff_key") > 0), first_day, last_day).select(
        "day", "staff_key", "service_level_key"
    )
    roles = _valid_days(service_levels, first_day, last_day).select(
        "day", "service_level_key", "service_level_name", "facility_key"
    )
    return held.join(roles, ["day", "service_level_key"]).select(
        "day", "staff_key", "service_level_key", "service_level_name", "facility_key"
    ).distinct()


def bed_census_by_day(fact: DataFrame, zones: DataFrame, bridge: DataFrame, locations: DataFrame) -> DataFrame:
    """Real beds per unit and facility on every day of the span, as the unit
    resolver would return them for each unit name that day."""
    first_day, last_day = _span(fact)
    zone_days = (
        _valid_days(zones, first_day, last_day)
        .filter(name_key("zone_name") == F.lower(F.trim("zone_name")))
        .select("day", "zone_key", "facility_key", trimmed_upper("zone_name").alias("unit"))
    )
    bridge_days = _valid_days(bridge, first_day, last_day).select("day", "zone_key", "location_key")
    bed_days = _valid_days(real_beds(locations), first_day, last_day).select("day", "location_key")
    linked = zone_days.join(bridge_days, ["day", "zone_key"]).join(bed_days, ["day", "location_key"])
    return linked.groupBy("day", "facility_key", "unit").agg(F.count_distinct("location_key").alias("n_beds"))


def unit_bed_days(fact: DataFrame, zones: DataFrame, bridge: DataFrame, locations: DataFrame) -> DataFrame:
    """The beds that :func:`bed_census_by_day` counts, with the greater of their labels:
    ``day, facility_key, unit, location_key, room_bed``."""
    first_day, last_day = _span(fact)
    units = _valid_days(zones, first_day, last_day).where(name_key("zone_name") == F.lower(F.trim("zone_name")))
    units = units.select("day", "zone_key", "facility_key", trimmed_upper("zone_name").alias("unit"))
    links = _valid_days(bridge, first_day, last_day).select("day", "zone_key", "location_key")
    label = F.concat("room_name", F.lit("-"), "bed_name").alias("room_bed")
    beds = _valid_days(real_beds(locations), first_day, last_day).groupBy("day", "location_key").agg(F.max(label).alias("room_bed"))
    # The beds of a day are few, their visits many: units are joined to whole beds only.
    return units.join(links, ["day", "zone_key"]).join(beds, ["day", "location_key"]).drop("zone_key").distinct()


def missed_rounding_hours(qualifying: DataFrame, bed_days: DataFrame) -> DataFrame:
    """Per bed and day, the hours in which a visit starts and the longest run of hours without one.

    The hours of a bed's day are 24 bits, which visits set; so each visit is
    reduced to one number before it is shuffled.  Beds without visits have 0 and 24.
    """
    visited = qualifying.where(F.col("hour_of_day").between(0, 23)).groupBy("date_key", "location_key")
    hours = visited.agg(F.bit_or(F.expr("shiftleft(1, hour_of_day)")).alias("hours"))
    hours = hours.select(date_of_key("date_key").alias("day"), "location_key", "hours")
    beds = bed_days.join(hours, ["day", "location_key"], "left").withColumn("hours", F.coalesce("hours", F.lit(0)))
    gaps = F.split(F.lpad(F.bin("hours"), 24, "0"), "1")
    return beds.select(
        "day",
        "facility_key",
        "unit",
        "location_key",
        "room_bed",
        F.bit_count("hours").cast("int").alias("hours_visited"),
        F.array_max(F.transform(gaps, F.length)).cast("int").alias("longest_unvisited_hours"),
    )


def hand_hygiene_by_unit_day(fact: DataFrame, detail_desc: DataFrame, zones: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per unit and day, badge encounters with staff in the room and how many of them include hand hygiene.

    An encounter has hygiene if any of its events, on whatever day and in
    whatever place, is of that type.  It counts once in each unit and on each day where staff were in a room.
    """
    hygiene = detail_desc.where(F.lower(F.trim("activity_type_desc")) == "hand hygiene").select("detail_desc_key").distinct()
    clean = fact.where("summary_id IS NOT NULL").join(F.broadcast(hygiene), "detail_desc_key").select("summary_id", F.lit(1).alias("clean")).distinct()
    attended = fact.where("summary_id IS NOT NULL AND in_room_duration IS NOT NULL AND (staff_key > 0 OR service_level_key > 0)")
    places = attended.select("summary_id", "date_key", "location_key").distinct()
    in_units = places.join(visit_units(places, zones, bridge), ["location_key", "date_key"])
    once = in_units.select("date_key", "facility_key", "unit", "summary_id").distinct().join(clean, "summary_id", "left")
    counts = once.groupBy("date_key", "facility_key", "unit").agg(F.count("*").alias("n_encounters"), F.count("clean").alias("n_with_hygiene"))
    return counts.withColumn("hygiene_share", F.col("n_with_hygiene") / F.col("n_encounters"))


def overlap_counts_by_unit_day(pairs: DataFrame, zones: DataFrame, bridge: DataFrame) -> DataFrame:
    """Overlapping stay pairs per unit and day of the overlap start.

    Pairs are summed per (location, day) before the unit lookup, so the join
    sees one row per bed-day however many pairs it holds.
    """
    per_bed = (
        pairs.withColumn("day", F.to_date("overlap_start"))
        .groupBy("location_key", "day")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("overlap_seconds").alias("_secs"))
    )
    units = location_units_by_day(per_bed.select("location_key", "day"), zones, bridge, day_col="day")
    return (
        per_bed.join(units, ["location_key", "day"])
        .groupBy("day", "facility_key", "unit")
        .agg(F.sum("_n").alias("n_pairs"), F.sum("_secs").cast("long").alias("overlap_seconds"))
    )


__all__ = [
    "approx_hourly_distinct_starts",
    "bed_census_by_day",
    "bed_daily_occupancy",
    "distinct_staff_per_unit_day",
    "floor_to_day",
    "hourly_start_counts",
    "qualifying_visits",
    "staff_daily_visit_totals",
    "staff_roles_by_day",
    "staff_room_sequence",
    "summary_totals",
    "top_busy_beds_per_unit",
    "top_busy_locations",
    "unit_hour_profile",
    "unknown_user_share",
    "visit_duration_histogram",
    "visit_duration_quantiles",
    "visit_gap_sensitivity",
]
