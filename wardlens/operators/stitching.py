"""Visit stitching: merging consecutive presence segments into visits.

A segment's start on the seconds-of-day axis is ``s = 86400 - time_key`` and
its end ``s + in_room_duration``.  Within a group (by default one day, one
location and one person; a NULL person forms its own group), segments are
ordered by ``s`` then ``fact_key``.  A segment *links* to the one just before
it when both carry the same non-NULL person and the same non-NULL role and
its start minus that segment's end is below the gap (strict; overlaps link).
A visit is a maximal run of linked segments; its duration is the sum of its
segments' durations, so gaps are left out and overlaps count twice.

This is a gaps-and-islands computation: one sort per group, ``lag`` for the
link test and a running sum of "starts a visit" flags as the visit number,
then one aggregate on the same partitioning.  No recursion and no self-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.columns import start_second

DAY_GROUP = ("date_key", "location_key", "staff_key")


def with_bounds(segments: DataFrame) -> DataFrame:
    """Add the start ``_s`` and end ``_e`` of each segment on the seconds axis."""
    return segments.withColumn("_s", start_second("time_key")).withColumn(
        "_e", F.col("_s") + F.col("in_room_duration")
    )


def segment_window(group_cols: Sequence[str], tiebreak: Sequence[str] = ()) -> Window:
    return Window.partitionBy(*group_cols).orderBy("_s", "fact_key", *tiebreak)


def link_test(prev_staff: Column, prev_role: Column, prev_end: Column, gap: int, match_role: bool) -> Column:
    """True when a segment continues the previous one (NULLs never link)."""
    cond = (prev_staff == F.col("staff_key")) & (F.col("_s") - prev_end < F.lit(gap))
    if match_role:
        cond = cond & (prev_role == F.col("service_level_key"))
    return F.coalesce(cond, F.lit(False))


def mark_visits(
    segments: DataFrame,
    gap: int = 10,
    group_cols: Sequence[str] = DAY_GROUP,
    match_role: bool = True,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Per segment: ``seq`` (place in its group), ``linked`` and ``visit_no``.

    ``visit_no`` numbers the visits of a group from 1; with the group columns
    it identifies a visit.  Both windows share one partitioning and one sort.
    """
    w = segment_window(group_cols, tiebreak)
    staged = with_bounds(segments).select(
        "*",
        F.row_number().over(w).alias("seq"),
        link_test(
            F.lag("staff_key").over(w), F.lag("service_level_key").over(w), F.lag("_e").over(w), gap, match_role
        ).alias("linked"),
    )
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return staged.withColumn(
        "visit_no", F.sum(F.when(F.col("linked"), 0).otherwise(1)).over(running).cast("long")
    )


def collapse_visits(
    marked: DataFrame,
    group_cols: Sequence[str] = DAY_GROUP,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per visit of :func:`mark_visits` output.

    Gives the first segment's role, time key and fact key, the last
    segment's time key, the earliest segment end key, first and last
    ``seq``, the summed duration and the segment count.
    """
    return marked.groupBy(*group_cols, "visit_no").agg(
        F.min_by("service_level_key", "seq").alias("service_level_key"),
        F.min_by("time_key", "seq").alias("start_time_key"),
        F.max_by("time_key", "seq").alias("last_start_time_key"),
        F.max(F.col("time_key") - F.col("in_room_duration")).cast("int").alias("earliest_end_time_key"),
        F.min("seq").cast("int").alias("first_seq"),
        F.max("seq").cast("int").alias("last_seq"),
        F.sum("in_room_duration").cast("long").alias("duration"),
        F.count(F.lit(1)).alias("n_segments"),
        F.min_by("fact_key", "seq").alias("first_fact_key"),
        *extra_aggs,
    )


def stitch(
    segments: DataFrame,
    gap: int = 10,
    group_cols: Sequence[str] = DAY_GROUP,
    match_role: bool = True,
    tiebreak: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Stitch segments into visits (see the module docstring)."""
    marked = mark_visits(segments, gap, group_cols, match_role, tiebreak)
    return collapse_visits(marked, group_cols, extra_aggs)


def stitchable_segments(fact: DataFrame) -> DataFrame:
    """Segments that take part in stitching: positive duration."""
    return fact.filter(F.col("in_room_duration") > 0)


VISIT_COLUMNS = [
    "date_key",
    "location_key",
    "staff_key",
    "service_level_key",
    "start_time_key",
    "duration",
    "n_segments",
    "first_fact_key",
]


def stitch_visits(fact: DataFrame, gap: int = 10) -> DataFrame:
    """Visits of the whole current fact, all days (the complete flag is ignored)."""
    visits = stitch(stitchable_segments(fact), gap=gap)
    return visits.select(*VISIT_COLUMNS)


def stitch_visits_last_anchor(fact: DataFrame, gap: int = 20) -> DataFrame:
    """Visits labelled by their last segment's start and earliest segment end."""
    visits = stitch(stitchable_segments(fact), gap=gap)
    return visits.select(
        "date_key",
        "location_key",
        "staff_key",
        "service_level_key",
        F.col("last_start_time_key"),
        "earliest_end_time_key",
        "first_seq",
        "last_seq",
        "duration",
        "first_fact_key",
    )


def segment_sequence(fact: DataFrame) -> DataFrame:
    """Place of each positive-duration segment in its day, location and person."""
    w = segment_window(DAY_GROUP)
    segs = with_bounds(stitchable_segments(fact))
    return segs.select("fact_key", F.row_number().over(w).cast("int").alias("seq"))


def adjacent_links(fact: DataFrame, gap: int = 10) -> DataFrame:
    """Each segment paired with the next one of its group, the gap between
    them and whether they link."""
    w = segment_window(DAY_GROUP)
    segs = with_bounds(stitchable_segments(fact))
    paired = segs.select(
        "fact_key",
        F.lead("fact_key").over(w).alias("next_fact_key"),
        (F.lead("_s").over(w) - F.col("_e")).cast("long").alias("gap_seconds"),
        F.lead("staff_key").over(w).alias("_next_staff"),
        F.lead("service_level_key").over(w).alias("_next_role"),
        "staff_key",
        "service_level_key",
    ).filter(F.col("next_fact_key").isNotNull())
    linked = F.coalesce(
        (F.col("_next_staff") == F.col("staff_key"))
        & (F.col("_next_role") == F.col("service_level_key"))
        & (F.col("gap_seconds") < gap),
        F.lit(False),
    )
    return paired.select("fact_key", "next_fact_key", "gap_seconds", linked.alias("linked"))


def visit_positions(fact: DataFrame, gap: int = 10) -> DataFrame:
    """Per segment: its visit's first fact key, its position in the visit and
    the visit's running duration up to and including it."""
    marked = mark_visits(stitchable_segments(fact), gap)
    w = Window.partitionBy(*DAY_GROUP, "visit_no").orderBy("seq")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marked.select(
        "fact_key",
        F.first("fact_key").over(running).alias("first_fact_key"),
        F.row_number().over(w).cast("int").alias("position"),
        F.sum("in_room_duration").over(running).cast("long").alias("running_duration"),
        F.col("in_room_duration").cast("long").alias("_duration"),
    )


def running_visit_duration(fact: DataFrame, gap: int = 10) -> DataFrame:
    return visit_positions(fact, gap).select("fact_key", "first_fact_key", "position", "running_duration")


def linked_chains(fact: DataFrame, gap: int = 10) -> DataFrame:
    """Every chain of linked consecutive segments (``n(n+1)/2`` per visit).

    Each segment ``j`` expands into its ``position`` candidate heads; the head
    row is found by an equi-join on (visit, position), so no visit is
    gathered into one task and the output is exactly the chains.
    """
    pos = visit_positions(fact, gap)
    ends = pos.select(
        F.col("first_fact_key").alias("_visit"),
        F.col("fact_key").alias("end_fact_key"),
        F.col("position").alias("_end_pos"),
        F.col("running_duration").alias("_end_run"),
        F.explode(F.sequence(F.lit(1), F.col("position"))).alias("_head_pos"),
    )
    heads = pos.select(
        F.col("first_fact_key").alias("_visit"),
        F.col("position").alias("_head_pos"),
        F.col("fact_key").alias("head_fact_key"),
        (F.col("running_duration") - F.col("_duration")).alias("_before_head"),
    )
    chains = ends.join(heads, ["_visit", "_head_pos"])
    return chains.select(
        "head_fact_key",
        "end_fact_key",
        (F.col("_end_pos") - F.col("_head_pos") + 1).cast("int").alias("n_rows"),
        (F.col("_end_run") - F.col("_before_head")).cast("long").alias("chain_duration"),
    )
