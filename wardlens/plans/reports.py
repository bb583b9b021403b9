"""The room-visit reports: hourly visit counts per bed, and the visit list.

Each report is one Spark job over a request DataFrame (see
:mod:`wardlens.operators.dimensions`): beds and roster are resolved per
request, the request's day of segments is matched to them, the segments are
stitched into visits, and the visits are labelled through the time
dimension.  A single report is a batch of one request; the batch functions
in :mod:`wardlens.plans.batch` reuse the same plan for many.

Matching follows the warehouse's reports exactly: a segment enters once for
each label of its bed and each roster row it matches, so a segment matching both its person and its
role enters twice (its duration counts twice), unless ``dedupe_matches``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.columns import concat_strict, hour_label
from wardlens.operators.dimensions import (
    UNKNOWN_USER,
    held_roles,
    level_roster,
    request_beds,
    request_roles,
    role_lists,
    single_request,
)
from wardlens.operators.stitching import collapse_visits, mark_visits
from wardlens.sources.schemas import HOURLY_STAFF_RESULT
from wardlens.sources.storage import cut_lineage
from wardlens.sources.warehouse import Warehouse

REQUEST_GROUP = ("request_id", "date_key", "location_key", "staff_key")
HOURLY_COLUMNS = ["room_bed", "num_of_staff", "hours", "hour_of_day"]
DETAIL_COLUMNS = ["room_bed", "start_time", "name", "time_in_room"]

# Pairs of a request and a segment on its beds that one task may compare; it sorts those that match.
MATCHES_PER_TASK = 2_000_000

# A day of a bed with more pairs than this share of a task's is split, so that tasks get about as many each.
SHARES_PER_TASK = 8


# --------------------------------------------------------------------------
# Inputs of a report run
# --------------------------------------------------------------------------


def request_day_fact(wh: Warehouse, requests: DataFrame, date_keys: Sequence[int] | None) -> DataFrame:
    """Current fact rows of the requests' days.

    With known ``date_keys`` (single reports) the date filter reaches the
    scan; otherwise the whole current fact is joined to the requests by day.
    """
    if date_keys is not None:
        return wh.current_fact_for_days(date_keys)
    return wh.current_fact


def place_pairs(wh: Warehouse, beds: DataFrame) -> DataFrame:
    """The ``pairs`` of a request and a segment on each day and bed of a request log."""
    place = ["date_key", "location_key"]
    segments = wh.raw_fact.groupBy(*place).agg(F.count(F.lit(1)).alias("_segments"))
    asked = beds.groupBy(*place).agg(F.count(F.lit(1)).alias("_asked"))
    return segments.join(asked, place).select(*place, (F.col("_segments") * F.col("_asked")).alias("pairs"))


def match_tasks(wh: Warehouse, beds: DataFrame) -> int:
    """Over how many tasks the segments and ``beds`` of a request log must be dealt, by day and bed.

    Their number of pairs grows with the product of both, which the size of neither shows.
    """
    pairs = place_pairs(wh, beds).agg(F.sum("pairs")).first()[0] or 0
    return max(pairs // MATCHES_PER_TASK + 1, int(wh.spark.conf.get("spark.sql.shuffle.partitions")))


def share_out(wh: Warehouse, beds: DataFrame, segments: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with the ``share`` of their day and bed in which they meet, if a busy bed has too many pairs for one task.

    Identified people are dealt to the shares, and every request goes to all of these.  Badges without
    a person have one key, so their segments go to further shares instead, to which requests are dealt.
    A request thus meets all segments of a person in one share, where they are stitched.
    """
    place = ["date_key", "location_key"]
    shares = F.ceil(F.col("pairs") * SHARES_PER_TASK / MATCHES_PER_TASK).cast("int")
    crowded = cut_lineage(place_pairs(wh, beds).select(*place, shares.alias("_shares")).where("_shares > 1"))
    if crowded.isEmpty():
        return segments, wanted
    people, badges = F.col("_shares"), F.ceil(F.sqrt("_shares")).cast("int")
    whole = F.array(F.lit(0))
    by_person = F.array(F.pmod(F.hash("staff_key"), people))
    of_segment = F.when(F.col("staff_key") > 0, by_person).otherwise(F.sequence(people, people + badges - 1))
    of_request = F.concat(F.sequence(F.lit(0), people - 1), F.array(people + F.pmod(F.hash("request_id"), badges)))

    def dealt(side: DataFrame, shares: Column) -> DataFrame:
        known = side.join(F.broadcast(crowded), place, "left")
        return known.withColumn("share", F.explode(F.when(people.isNull(), whole).otherwise(shares))).drop("_shares")

    return dealt(segments, of_segment), dealt(wanted, of_request)


def placed_segments(day_fact: DataFrame, beds: DataFrame, requests: DataFrame) -> DataFrame:
    """Positive-duration segments on a request's beds and day.

    A segment enters once and carries the greater label of its bed.  Requests with
    ``completed_only`` keep only rows whose complete flag is true.
    """
    segs = day_fact.filter(F.col("in_room_duration") > 0).select(
        "fact_key",
        "date_key",
        "location_key",
        "staff_key",
        "service_level_key",
        "time_key",
        "in_room_duration",
        "event_time",
        "complete",
    )
    placed = segs.join(greatest_labels(beds), ["date_key", "location_key"])
    flags = requests.select("request_id", F.coalesce("completed_only", F.lit(True)).alias("_completed_only"))
    placed = placed.join(flags, "request_id")
    keep = ~F.col("_completed_only") | F.coalesce(F.col("complete"), F.lit(False))
    return placed.filter(keep).drop("_completed_only")


def roster_entries(placed: DataFrame, roster: DataFrame) -> DataFrame:
    """Match segments to a roster by person or by role.

    The two arms are equi-joins (an OR join would be planned as a nested
    loop); a segment matching both arms is returned once per arm, and once
    per roster row within an arm.  ``matched_as`` is ``'staff'`` or ``'role'``.
    """
    staff_rows = roster.filter(F.col("is_staff")).select(
        "request_id", F.col("roster_key").alias("staff_key")
    )
    role_rows = roster.filter(~F.col("is_staff")).select(
        "request_id", F.col("roster_key").alias("service_level_key")
    )
    by_staff = placed.join(staff_rows, ["request_id", "staff_key"]).withColumn("matched_as", F.lit("staff"))
    by_role = placed.join(role_rows, ["request_id", "service_level_key"]).withColumn("matched_as", F.lit("role"))
    return by_staff.unionByName(by_role)


def request_entries(
    wh: Warehouse,
    day_fact: DataFrame,
    beds: DataFrame,
    requests: DataFrame,
    roles: DataFrame | None = None,
    named: bool = False,
    carry: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Positive-duration segments on the requests' beds and days, matched to their rosters by person or by role.

    A segment enters once per row of ``beds``, and there once for a person who holds one of the
    request's ``roles`` and once for its own role.  With ``named`` it enters once for each name of the
    person and role held, as ``entry_name`` says.

    Requests bring their roles and segments those of their person to the one join by day and bed, so
    no roster is listed per request, and stitching and counting by day and bed need no further shuffle.
    """
    roles = request_roles(requests, wh.dim_service_level) if roles is None else roles
    asked = requests.select("request_id", "as_of", F.coalesce("completed_only", F.lit(True)).alias("_completed_only"))
    wanted = beds.join(asked.join(role_lists(roles), "request_id"), "request_id")
    segs = day_fact.filter(F.col("in_room_duration") > 0).select(
        "fact_key", "date_key", "location_key", "staff_key", "service_level_key", "time_key", "in_room_duration", "complete", *carry
    )
    segs = segs.join(held_roles(wh.dim_staff_service_level, wh.dim_staff if named else None), "staff_key", "left")
    place = ["date_key", "location_key"]
    if tasks is not None:
        segs, wanted = share_out(wh, beds, segs, wanted)
        place += [column for column in segs.columns if column == "share"]
        segs, wanted = (side.repartition(tasks, *place) for side in (segs, wanted))
    placed = segs.join(wanted, place).filter(~F.col("_completed_only") | F.coalesce("complete", F.lit(False)))

    def asked_for(held: Column) -> Column:
        in_force = (held["first"] <= F.col("as_of")) & (F.col("as_of") <= held["last"])
        return in_force & F.array_contains("role_keys", held["service_level_key"])

    by_staff, by_role = F.exists("held", asked_for), F.array_contains("role_keys", F.col("service_level_key"))
    if named:
        placed = placed.filter(by_staff | by_role)
        people = F.flatten(F.transform(F.filter("held", asked_for), lambda held: _named_matches("staff", held["staff_name"], held["service_level_key"])))
        badges = _named_matches("role", F.lit(UNKNOWN_USER), F.col("service_level_key"))
        matches = F.concat(F.coalesce(F.array_distinct(people), F.array()), badges)
        entries = placed.withColumn("_match", F.explode(matches))
        name = concat_strict("_match.name", F.lit(" ("), "_match.level_name", F.lit(")"))
        entries = entries.withColumn("entry_name", name).withColumn("matched_as", F.col("_match.matched_as")).drop("_match")
    else:
        arms = F.array(F.when(by_staff, F.lit("staff")), F.when(by_role, F.lit("role")))
        entries = placed.withColumn("matched_as", F.explode(F.array_compact(arms)))
    return entries.drop("held", "role_keys", "roles", "as_of", "complete", "_completed_only")


def _named_matches(matched_as: str, name: Column, role: Column) -> Column:
    """The request's roles of one key, each with the name that a visit shows for it."""
    match = lambda asked: F.struct(F.lit(matched_as).alias("matched_as"), name.alias("name"), asked["level_name"].alias("level_name"))
    return F.transform(F.filter("roles", lambda asked: F.coalesce(asked["service_level_key"] == role, F.lit(False))), match)


def greatest_labels(beds: DataFrame) -> DataFrame:
    """Each bed of a request once, with the greater label if it has two."""
    return beds.groupBy("request_id", "date_key", "location_key").agg(F.max("room_bed").alias("room_bed"))


def keep_first_rows(entries: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` entries of each request, in order of location,
    person (NULL first) and place within (location, person).

    Uses a window top-k, which Spark runs as a partial group limit before the
    shuffle, so no request's rows are gathered in one task.
    """
    seq_w = Window.partitionBy("request_id", "location_key", "staff_key").orderBy(
        F.col("time_key").desc(), "fact_key", "matched_as", "room_bed"
    )
    numbered = entries.withColumn("_seq", F.row_number().over(seq_w))
    top_w = Window.partitionBy("request_id").orderBy(
        F.col("location_key").asc_nulls_first(), F.col("staff_key").asc_nulls_first(), "_seq"
    )
    return numbered.withColumn("_top", F.row_number().over(top_w)).filter(F.col("_top") <= limit).drop(
        "_seq", "_top"
    )


def stitch_entries(
    entries: DataFrame,
    gap: int,
    match_role: bool = True,
    extra_aggs: Sequence[Column] = (),
    tiebreak: Sequence[str] = ("matched_as",),
) -> DataFrame:
    """Stitch roster entries per (request, day, location, person), where :func:`share_out` let them meet."""
    group = [*REQUEST_GROUP, *(column for column in entries.columns if column == "share")]
    marked = mark_visits(entries, gap, group, match_role, tiebreak)
    aggs = [F.max("room_bed").alias("room_bed"), *extra_aggs]
    return collapse_visits(marked, group, aggs)


# --------------------------------------------------------------------------
# Time dimension helpers (dim_time is a fixed 86,401-row table: broadcast)
# --------------------------------------------------------------------------


def hour_numbers(dim_time: DataFrame) -> DataFrame:
    """Per hour of day: its label, and how many seconds the dimension has."""
    return (
        dim_time.groupBy("hour_of_day")
        .agg(
            hour_label(F.max("hour_12"), F.max("ampm")).alias("hours"),
            F.count("time_key").alias("_seconds"),
        )
        .filter(F.col("hour_of_day").cast("int") >= 0)
    )


def hourly_counts(
    visits: DataFrame, dim_time: DataFrame, start_col: str, count_distinct: bool = True
) -> DataFrame:
    """Count visit starts per (request, location, hour of the start key).

    Returns ``request_id, date_key, location_key, hour_of_day, room_bed,
    num_of_staff, hours``.
    """
    clock = F.broadcast(
        dim_time.select(F.col("time_key").alias(start_col), "hour_of_day", "hour_12", "ampm")
    )
    timed = visits.join(clock, start_col).filter(F.col("hour_of_day").cast("int") >= 0)
    counter = F.count_distinct(start_col) if count_distinct else F.count(start_col)
    return timed.groupBy("request_id", "date_key", "location_key", "hour_of_day").agg(
        F.max("room_bed").alias("room_bed"),
        counter.alias("num_of_staff"),
        hour_label(F.max("hour_12"), F.max("ampm")).alias("hours"),
    )


def hourly_report_rows(requests: DataFrame, visits: DataFrame, dim_time: DataFrame, start_col: str) -> DataFrame:
    """Distinct visit starts per request, bed and hour, and a row with a NULL bed and
    count 0 for each request and hour that has a second no visit starts in.

    An hour has such a second when its distinct start keys over all beds are fewer
    than its seconds, so no row per second is made.
    """
    clock = F.broadcast(dim_time.select(F.col("time_key").alias(start_col), "hour_of_day", "hour_12", "ampm"))
    timed = visits.join(clock, start_col).filter(F.col("hour_of_day").cast("int") >= 0)
    cells = timed.groupBy("request_id", "date_key", "location_key", "hour_of_day").agg(
        F.max("room_bed").alias("room_bed"),
        F.collect_set(start_col).alias("starts"),
        hour_label(F.max("hour_12"), F.max("ampm")).alias("hours"),
    )
    cell = F.struct("room_bed", F.size("starts").cast("long").alias("num_of_staff"), "hours", "starts")
    hours = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda hour: F.lpad(hour.cast("string"), 2, "0"))
    grid = requests.select("request_id", F.explode(hours).alias("hour_of_day"))
    grid = grid.join(F.broadcast(hour_numbers(dim_time)), "hour_of_day")
    counted = cells.select("request_id", "hour_of_day", cell.alias("cell")).unionByName(grid, allowMissingColumns=True)
    by_hour = counted.groupBy("request_id", "hour_of_day").agg(
        F.collect_list("cell").alias("cells"), F.max("hours").alias("hours"), F.max("_seconds").alias("_seconds")
    )
    taken = F.size(F.array_distinct(F.flatten(F.transform("cells", lambda c: c["starts"]))))
    row = lambda bed, count, hours: F.struct(bed.alias("room_bed"), count.alias("num_of_staff"), hours.alias("hours"))
    beds = F.transform("cells", lambda c: row(c["room_bed"], c["num_of_staff"], c["hours"]))
    free = F.array(F.when(taken < F.col("_seconds"), row(F.lit(None).cast("string"), F.lit(0).cast("long"), F.col("hours"))))
    rows = by_hour.select("request_id", "hour_of_day", F.inline(F.concat(beds, F.array_compact(free))))
    return rows.select("request_id", *HOURLY_COLUMNS)


def sorted_hourly(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("room_bed").asc_nulls_first(), F.col("hour_of_day").asc_nulls_first())


# --------------------------------------------------------------------------
# Hourly visit counts
# --------------------------------------------------------------------------


def hourly_visit_report(
    wh: Warehouse,
    requests: DataFrame,
    date_keys: Sequence[int] | None = None,
    gap: int = 10,
    min_duration: int = 1,
    split_units: bool = False,
    anchor: str = "first",
    first_rows: int | None = None,
) -> DataFrame:
    """Hourly visit counts for every request; rows keep their ``request_id``.

    ``anchor='first'`` dates a visit by its first segment (final reports),
    ``'last'`` by its last one (drafts).  ``first_rows`` keeps only that many
    selected segments per request before stitching.  ``num_of_staff`` counts
    distinct start keys, so two visits starting in the same second count once.
    """
    beds = request_beds(requests, wh.dim_zone, wh.dim_zone_location, wh.dim_location, split_units)
    tasks = match_tasks(wh, beds) if date_keys is None else None
    entries = request_entries(wh, request_day_fact(wh, requests, date_keys), beds, requests, tasks=tasks)
    if first_rows is not None:
        entries = keep_first_rows(entries, first_rows)
    visits = stitch_entries(entries, gap).filter(F.col("duration") >= min_duration)
    start_col = "start_time_key" if anchor == "first" else "last_start_time_key"
    return hourly_report_rows(requests, visits, wh.dim_time, start_col)


def _resolve_as_of(as_of: dt.datetime | str | None) -> dt.datetime:
    if as_of is None:
        return dt.datetime.now() - dt.timedelta(days=1)
    if isinstance(as_of, str):
        return dt.datetime.fromisoformat(as_of)
    return as_of


def _date_key(as_of: dt.datetime) -> int:
    return as_of.year * 10000 + as_of.month * 100 + as_of.day


def hourly_bed_visits(
    wh: Warehouse,
    as_of: dt.datetime | str | None,
    unit: str | None,
    levels: str | None,
    facility: int = 1,
    gap: int = 10,
    min_duration: int = 120,
    completed_only: bool = True,
) -> DataFrame:
    """Visits of at least ``min_duration`` s per bed and hour for one unit and day.

    ``num_of_staff`` is the number of distinct start seconds.  Each hour with a
    second in which no visit starts adds a row with a NULL bed and count 0.
    Sorted by bed (NULL first), then hour.  A NULL ``as_of`` means one day
    before now, time of day kept.
    """
    when = _resolve_as_of(as_of)
    req = single_request(wh.spark, when, unit, levels, facility, completed_only)
    rows = hourly_visit_report(wh, req, [_date_key(when)], gap, min_duration)
    return sorted_hourly(rows.select(*HOURLY_COLUMNS))


def hourly_bed_visits_all_activity(
    wh: Warehouse,
    as_of: dt.datetime | str | None,
    unit: str | None,
    levels: str | None,
    facility: int = 1,
    start_time: str | None = "07:00:00",
    end_time: str | None = "08:00:00",
) -> DataFrame:
    """:func:`hourly_bed_visits` counting incomplete activity too.

    ``start_time`` and ``end_time`` are accepted for compatibility with the
    report's signature and filter nothing.
    """
    return hourly_bed_visits(wh, as_of, unit, levels, facility, completed_only=False)


def hourly_bed_visits_preview(
    wh: Warehouse,
    as_of: dt.datetime | str | None,
    units: str | None,
    levels: str | None,
    facility: int = 5,
    limit: int = 4,
    gap: int = 20,
    min_duration: int = 1,
) -> DataFrame:
    """Draft hourly report from only the first ``limit`` selected segments.

    Several units, complete flag ignored, visits dated by their last segment.
    """
    when = _resolve_as_of(as_of)
    req = single_request(wh.spark, when, units, levels, facility, completed_only=False)
    rows = hourly_visit_report(
        wh, req, [_date_key(when)], gap, min_duration, split_units=True, anchor="last", first_rows=limit
    )
    return sorted_hourly(rows.select(*HOURLY_COLUMNS))


def hourly_staff_counts(
    wh: Warehouse,
    requests: DataFrame,
    date_keys: Sequence[int] | None = None,
    gap: int = 20,
) -> DataFrame:
    """Draft hourly counts: identified staff only, role changes do not split
    visits, no minimum, visits dated by their last segment and counted (not
    distinct).  Returns ``request_id, hour_of_day, hours, room_bed, num_of_staff``.
    """
    beds = request_beds(requests, wh.dim_zone, wh.dim_zone_location, wh.dim_location, split_units=True)
    roles = request_roles(requests, wh.dim_service_level, positive_keys=False)
    tasks = match_tasks(wh, beds) if date_keys is None else None
    entries = request_entries(wh, request_day_fact(wh, requests, date_keys), greatest_labels(beds), requests, roles, tasks=tasks)
    visits = stitch_entries(entries.filter(F.col("matched_as") == "staff"), gap, match_role=False).select(
        "request_id", "date_key", "location_key", "room_bed", "last_start_time_key"
    )
    bed_rows = hourly_counts(visits, wh.dim_time, "last_start_time_key", count_distinct=False)
    bed_rows = bed_rows.select(
        "request_id",
        F.col("hour_of_day").cast("int").alias("hour_of_day"),
        "hours",
        "room_bed",
        F.col("num_of_staff").cast("int").alias("num_of_staff"),
    )
    hours = (
        wh.dim_time.filter(F.col("hour_12").cast("int") > 0)
        .select(F.col("hour_of_day").cast("int").alias("hour_of_day"), hour_label("hour_12", "ampm").alias("hours"))
        .distinct()
    )
    spine = (
        requests.select("request_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
        .join(F.broadcast(hours), "hour_of_day")
        .select(
            "request_id",
            "hour_of_day",
            "hours",
            F.lit(None).cast("string").alias("room_bed"),
            F.lit(None).cast("int").alias("num_of_staff"),
        )
    )
    return spine.unionByName(bed_rows)


def hourly_staff_visits_units(
    wh: Warehouse,
    as_of: dt.datetime | str | None,
    units: str | None,
    levels: str | None,
    result_path: str,
    facility: int = 5,
    gap: int = 20,
) -> DataFrame:
    """Draft hourly report over several units, written to a result table.

    The hour rows and the bed rows are appended, in that order, to a result
    table of a declared schema (values cast by position), and the table's
    rows are returned unsorted.  A NULL ``as_of`` selects no day, leaving only
    the hour rows.
    """
    from wardlens.sources.sinks import append_rows, create_table

    if as_of is None:
        req = single_request(wh.spark, dt.datetime(1900, 1, 1), units, levels, facility, False)
        req = req.withColumn("as_of", F.lit(None).cast("timestamp_ntz")).withColumn(
            "date_key", F.lit(None).cast("int")
        )
        date_keys: list[int] = []
    else:
        when = _resolve_as_of(as_of)
        req = single_request(wh.spark, when, units, levels, facility, completed_only=False)
        date_keys = [_date_key(when)]
    rows = hourly_staff_counts(wh, req, date_keys, gap).drop("request_id")
    create_table(wh.spark, result_path, HOURLY_STAFF_RESULT)
    spine = rows.filter(F.col("room_bed").isNull() & F.col("num_of_staff").isNull())
    beds = rows.filter(F.col("room_bed").isNotNull() | F.col("num_of_staff").isNotNull())
    append_rows(spine, HOURLY_STAFF_RESULT, result_path)
    append_rows(beds, HOURLY_STAFF_RESULT, result_path)
    return wh.spark.read.schema(HOURLY_STAFF_RESULT).parquet(result_path)


# --------------------------------------------------------------------------
# Visit detail
# --------------------------------------------------------------------------


def _name_order(name: Column) -> Column:
    """Case-insensitive ordering key of a name, exact text as tiebreak."""
    return F.when(name.isNotNull(), F.struct(F.lower(name).alias("k"), name.alias("v")))


def _greatest_name(name_col: str) -> Column:
    return F.max(_name_order(F.col(name_col)))["v"]


def visit_detail_rows(
    wh: Warehouse,
    requests: DataFrame,
    date_keys: Sequence[int] | None = None,
    gap: int = 10,
    min_duration: int = 120,
    dedupe_matches: bool = False,
) -> DataFrame:
    """Qualifying visits of every request: ``request_id, date_key, room_bed,
    start_time, name, time_in_room``.

    The name of a visit is the greatest non-NULL name among its segments,
    compared case-insensitively: ``Last, First (Role)`` for a person,
    ``Unknown User (Role)`` for a role badge.  ``time_in_room`` reads
    ``mm:ss`` under an hour, else ``HH:mm:ss``; visits of a day or more have
    no clock label and are left out.
    """
    beds = request_beds(requests, wh.dim_zone, wh.dim_zone_location, wh.dim_location)
    beds = greatest_labels(beds) if dedupe_matches else beds
    tasks = match_tasks(wh, beds) if date_keys is None else None
    entries = request_entries(wh, request_day_fact(wh, requests, date_keys), beds, requests, named=True, tasks=tasks)
    if dedupe_matches:
        entries = single_entry_per_segment(entries)
    visits = stitch_entries(
        entries,
        gap,
        extra_aggs=[_greatest_name("entry_name").alias("name")],
        tiebreak=("matched_as", "entry_name"),
    ).filter(F.col("duration") >= min_duration)
    return label_visits(visits, wh.dim_time).select("request_id", "date_key", *DETAIL_COLUMNS)


def single_entry_per_segment(entries: DataFrame) -> DataFrame:
    """One entry per (request, segment): a person's name when any person row
    matched, else the greatest role-badge name."""
    person = F.when(F.col("matched_as") == "staff", _name_order(F.col("entry_name")))
    role = F.when(F.col("matched_as") == "role", _name_order(F.col("entry_name")))
    keys = ["request_id", "fact_key"]
    others = [c for c in entries.columns if c not in (*keys, "entry_name", "matched_as")]
    named = entries.groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in others],
        F.max(F.col("matched_as") == "staff").alias("_has_person"),
        F.max(person).alias("_person"),
        F.max(role).alias("_role"),
    )
    name = F.when(F.col("_has_person"), F.col("_person")["v"]).otherwise(F.col("_role")["v"])
    return named.select(*keys, *others, name.alias("entry_name"), F.lit("once").alias("matched_as"))


def label_visits(visits: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Add ``start_time`` (clock of the start key) and ``time_in_room``.

    Both come from the time dimension: the start by time key, the duration
    by seconds past midnight, so visits of 86,400 s or more drop out.
    """
    starts = F.broadcast(dim_time.select(F.col("time_key").alias("start_time_key"), F.col("time_of_day").alias("start_time")))
    lengths = F.broadcast(
        dim_time.select(
            F.col("seconds_past_midnight").cast("long").alias("duration"),
            F.when(F.col("hour_of_day") != "00", F.col("time_of_day"))
            .otherwise(F.concat(F.col("minute_of_hour"), F.lit(":"), F.col("second_of_minute")))
            .alias("time_in_room"),
        )
    )
    return visits.join(starts, "start_time_key").join(lengths, "duration")


def visit_detail(
    wh: Warehouse,
    as_of: dt.datetime | str | None,
    unit: str | None,
    levels: str | None,
    facility: int = 1,
    gap: int = 10,
    min_duration: int = 120,
    dedupe_matches: bool = False,
) -> DataFrame:
    """One row per qualifying visit of a unit and day, sorted by bed and start."""
    when = _resolve_as_of(as_of)
    req = single_request(wh.spark, when, unit, levels, facility, completed_only=True)
    rows = visit_detail_rows(wh, req, [_date_key(when)], gap, min_duration, dedupe_matches)
    return rows.select(*DETAIL_COLUMNS).orderBy(
        F.col("room_bed").asc_nulls_first(), F.col("start_time").asc_nulls_first()
    )


# --------------------------------------------------------------------------
# Ad-hoc event reports over the whole fact
# --------------------------------------------------------------------------


def attributed(fact: DataFrame) -> Column:
    """An in-room event with a known person or role (NULL keys fail)."""
    return F.col("in_room_duration").isNotNull() & F.coalesce(
        (F.col("staff_key") > 0) | (F.col("service_level_key") > 0), F.lit(False)
    )


def summary_event_trail(fact: DataFrame, detail_desc: DataFrame) -> DataFrame:
    """Every described event of each summary holding an attributed event,
    repeated once per attributed event of that summary, sorted by summary
    and time.

    The k attributed rows of a summary are first counted per summary (one
    aggregate), then each described row is repeated k times, so a summary
    with many attributed events never becomes a k-by-m join in one task.
    """
    qualifying = (
        fact.filter(attributed(fact) & F.col("summary_id").isNotNull())
        .groupBy("summary_id")
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    described = fact.filter(F.col("summary_id").isNotNull()).join(
        detail_desc.select("detail_desc_key", "activity_type_desc"), "detail_desc_key"
    )
    trail = described.join(qualifying, "summary_id").select(
        "summary_id",
        "event_time",
        "location_key",
        "in_room_duration",
        "activity_type_desc",
        "staff_key",
        "service_level_key",
        F.explode(F.array_repeat(F.lit(0), F.col("_k").cast("int"))).alias("_copy"),
    )
    return trail.drop("_copy").orderBy("summary_id", "event_time")


def busy_locations(fact: DataFrame, more_than: int = 1, by_day: bool = False) -> DataFrame:
    """Attributed in-room events with a summary id per location (and day),
    keeping counts above ``more_than``."""
    keys = ["date_key", "location_key"] if by_day else ["location_key"]
    counted = fact.filter(attributed(fact)).groupBy(*keys).agg(F.count("summary_id").alias("n_events"))
    return counted.filter(F.col("n_events") > more_than)


# --------------------------------------------------------------------------
# Building blocks exposed as their own results
# --------------------------------------------------------------------------


def day_segments(
    wh: Warehouse, as_of: dt.datetime | str, unit: str, levels: str, facility: int = 1, completed_only: bool = True
) -> DataFrame:
    """One day's roster entries on a unit's beds, numbered per bed and person.

    ``seq`` orders each (location, person) group by time key descending
    (earliest clock first), ties by fact key; the two entries of a segment
    matching both person and role take consecutive places.
    """
    when = _resolve_as_of(as_of)
    req = single_request(wh.spark, when, unit, levels, facility, completed_only)
    beds = request_beds(req, wh.dim_zone, wh.dim_zone_location, wh.dim_location)
    roster = level_roster(req, wh.dim_service_level, wh.dim_staff_service_level)
    placed = placed_segments(request_day_fact(wh, req, [_date_key(when)]), beds, req)
    entries = roster_entries(placed, roster)
    w = Window.partitionBy("request_id", "location_key", "staff_key").orderBy(
        F.col("time_key").desc(), "fact_key", "matched_as"
    )
    return entries.select(
        "fact_key",
        "location_key",
        "room_bed",
        "staff_key",
        "service_level_key",
        F.col("time_key").alias("start_time_key"),
        (F.col("time_key") - F.col("in_room_duration")).cast("int").alias("end_time_key"),
        "in_room_duration",
        "event_time",
        "matched_as",
        F.row_number().over(w).cast("int").alias("seq"),
    )


def either_key_matches(wh: Warehouse, as_of: dt.datetime | str, levels: str, facility: int = 1) -> DataFrame:
    """One day's segments matched to a roster by person or by role: one row
    per (segment, arm) match, ``fact_key, matched_key, is_staff``."""
    when = _resolve_as_of(as_of)
    req = single_request(wh.spark, when, None, levels, facility)
    roster = level_roster(req, wh.dim_service_level, wh.dim_staff_service_level)
    day = wh.current_fact_for_days([_date_key(when)]).select("fact_key", "staff_key", "service_level_key")
    by_staff = day.join(
        roster.filter(F.col("is_staff")).select(F.col("roster_key").alias("staff_key")), "staff_key"
    ).select("fact_key", F.col("staff_key").alias("matched_key"), F.lit(True).alias("is_staff"))
    by_role = day.join(
        roster.filter(~F.col("is_staff")).select(F.col("roster_key").alias("service_level_key")), "service_level_key"
    ).select("fact_key", F.col("service_level_key").alias("matched_key"), F.lit(False).alias("is_staff"))
    return by_staff.unionByName(by_role)


def role_only_visit_detail(
    wh: Warehouse,
    as_of: dt.datetime | str,
    unit: str,
    facility: int = 1,
    gap: int = 10,
    min_duration: int = 120,
) -> DataFrame:
    """One day's qualifying visits recorded only by role badges on a unit's
    beds: ``room_bed, start_time, role, duration``."""
    when = _resolve_as_of(as_of)
    req = single_request(wh.spark, when, unit, None, facility)
    beds = request_beds(req, wh.dim_zone, wh.dim_zone_location, wh.dim_location)
    placed = placed_segments(request_day_fact(wh, req, [_date_key(when)]), beds, req)
    role_only = placed.filter((F.col("staff_key") == 0) & (F.col("service_level_key") > 0))
    visits = collapse_visits(
        mark_visits(role_only, gap, REQUEST_GROUP), REQUEST_GROUP, [F.max("room_bed").alias("room_bed")]
    ).filter(F.col("duration") >= min_duration)
    starts = F.broadcast(
        wh.dim_time.select(F.col("time_key").alias("start_time_key"), F.col("time_of_day").alias("start_time"))
    )
    roles = F.broadcast(
        wh.dim_service_level.select("service_level_key", F.col("service_level_name").alias("role"))
    )
    return visits.join(starts, "start_time_key").join(roles, "service_level_key", "left").select(
        "room_bed", "start_time", "role", "duration"
    )
