"""Overlapping stays: intervals, overlap pairs and overlap counts.

An *interval* is a stay of an identified person: ``event_time`` to
``end_time``.  An ordered pair (a, b) of intervals at one location counts when
the two differ in person or in role (a NULL comparison is not a difference),
b starts inside a (``a.start <= b.start <= a.end``), and the number of unit
boundaries from b's start to the earlier end is above ``more_than``.

Two strategies, both without a nested-loop join:

* :func:`overlap_pairs` lists the pairs with a *bucketed range join*: every
  interval is exploded into the fixed time buckets it covers, and each right
  interval joins on (location, bucket of its start).  Each pair meets in
  exactly one bucket, and a busy location is spread over many join keys.
* :func:`overlap_counts` counts the pairs *without listing them*.  Both stays
  of a pair are longer than ``more_than`` units, since ``end = start + duration``
  in whole units.  So b pairs with as many stays as have begun by its start,
  less those that end fewer than ``more_than + 1`` units after it: a running sum
  over two events per stay.  Same-person pairs are removed by inclusion and
  exclusion over (person) and (person, role) subsets.  The sum runs within each
  day, and a day's stays also pair with those still there from earlier days, so
  a busy location is shared out by day.  The cost is linear in the stays even
  where the number of pairs is nearly quadratic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.columns import add_duration, boundary_diff, earlier_of, epoch_micros

UNIT_MICROS = {"hour": 3_600_000_000, "second": 1_000_000}
DAY_MICROS = 86_400_000_000
PERSON_ROLE = ("location_key", "staff_key", "service_level_key")

# Most stays last a minute or two.  In longer buckets a busy room compares mostly stays that never met.
BUCKET_SECONDS = 120


def presence_intervals(fact: DataFrame, unit: str = "hour", min_duration: int = 2) -> DataFrame:
    """Stays of identified staff with a duration above ``min_duration``.

    The duration is added in ``unit``: ``'hour'`` reproduces the warehouse's
    ad-hoc analysis literally, ``'second'`` reads durations as seconds.
    """
    rows = fact.filter((F.col("in_room_duration") > min_duration) & (F.col("staff_key") > 0))
    return rows.select(
        "location_key",
        "event_time",
        "staff_key",
        add_duration("event_time", "in_room_duration", unit).alias("end_time"),
        "fact_key",
        "service_level_key",
    )


def _differ(a_staff: str, b_staff: str, a_role: str, b_role: str):
    return F.coalesce(
        (F.col(a_staff) != F.col(b_staff)) | (F.col(a_role) != F.col(b_role)), F.lit(False)
    )


def overlap_pairs(
    intervals: DataFrame,
    unit: str = "second",
    more_than: int = 2,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """The ordered overlapping pairs, with both stays and the overlap span.

    ``overlap_start`` is b's start, ``overlap_end`` the earlier end and
    ``overlap_seconds`` the boundaries crossed between them in ``unit``.
    """
    bucket = F.lit(bucket_seconds * 1_000_000)
    base = intervals.select(
        "location_key",
        "fact_key",
        "staff_key",
        "service_level_key",
        F.col("event_time").alias("start"),
        F.col("end_time").alias("end"),
        F.floor(epoch_micros("event_time") / bucket).alias("_b0"),
        F.floor(epoch_micros("end_time") / bucket).alias("_b1"),
    )
    left = base.select(
        "location_key",
        *[F.col(c).alias(f"{c}_a") for c in ("fact_key", "staff_key", "service_level_key", "start", "end")],
        F.explode(F.sequence("_b0", F.greatest("_b0", "_b1"))).alias("_bucket"),
    )
    right = base.select(
        "location_key",
        *[F.col(c).alias(f"{c}_b") for c in ("fact_key", "staff_key", "service_level_key", "start", "end")],
        F.col("_b0").alias("_bucket"),
    )
    joined = left.join(right, ["location_key", "_bucket"])
    overlap_end = earlier_of("end_a", "end_b")
    pairs = joined.filter(
        (F.col("start_a") <= F.col("start_b"))
        & (F.col("start_b") <= F.col("end_a"))
        & _differ("staff_key_a", "staff_key_b", "service_level_key_a", "service_level_key_b")
    ).select(
        "location_key",
        "fact_key_a",
        "staff_key_a",
        "service_level_key_a",
        "fact_key_b",
        "staff_key_b",
        "service_level_key_b",
        F.col("start_b").alias("overlap_start"),
        overlap_end.alias("overlap_end"),
    )
    crossed = boundary_diff("overlap_start", "overlap_end", unit)
    return pairs.filter(crossed > more_than).withColumn(
        "overlap_seconds", boundary_diff("overlap_start", "overlap_end", "second").cast("long")
    )


def _presence_changes(intervals: DataFrame, unit: str, more_than: int) -> DataFrame:
    """Two rows per stay: ``at`` its start and its end, the ``change`` in the number of
    stays that a stay beginning then pairs with, and whether one has ``begun``."""
    step = F.lit(UNIT_MICROS[unit])
    length = boundary_diff("event_time", "end_time", unit).cast("long")
    start = epoch_micros("event_time")
    long_enough = intervals.filter(F.col("location_key").isNotNull() & (length > more_than))
    stays = long_enough.select(
        *PERSON_ROLE, start.alias("_start"), ((F.floor(start / step) + length - more_than) * step).alias("_until")
    ).repartition("location_key", "staff_key")
    begins = F.struct(F.col("_start").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("begun"))
    leaves = F.struct(F.col("_until").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("begun"))
    return stays.select(*PERSON_ROLE, F.inline(F.array(begins, leaves)))


def overlap_counts(intervals: DataFrame, unit: str = "hour", more_than: int = 2) -> DataFrame:
    """Ordered overlapping pairs per location, counted without listing them.

    ``intervals`` come from :func:`presence_intervals` with the same ``unit``.
    Returns ``n_overlaps, location_key`` for locations with a pair.
    """
    changes = _presence_changes(intervals, unit, more_than)
    person = Window.partitionBy("location_key", "staff_key").orderBy("at")
    has_role = F.col("service_level_key").isNotNull()
    same_person = F.sum("change").over(person)
    same_person_roles = F.sum(F.when(has_role, F.col("change"))).over(person)
    same_role = F.sum("change").over(Window.partitionBy(*PERSON_ROLE).orderBy("at"))
    excluded = same_person - F.when(has_role, same_person_roles - same_role).otherwise(0)
    day = F.floor(F.col("at") / DAY_MICROS)
    moments = changes.select("location_key", "at", "change", "begun", (F.col("begun") * excluded).alias("excluded"), day.alias("day"))
    moments = moments.repartition("location_key", "day")
    present = F.sum("change").over(Window.partitionBy("location_key", "day").orderBy("at"))
    days = (
        moments.withColumn("pairs", F.col("begun") * present - F.col("excluded"))
        .groupBy("location_key", "day")
        .agg(*[F.sum(c).alias(c) for c in ("pairs", "begun", "change")])
    )
    earlier = Window.partitionBy("location_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    staying = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    counted = (
        days.withColumn("pairs", F.col("pairs") + F.col("begun") * staying)
        .groupBy("location_key")
        .agg(F.sum("pairs").alias("n_overlaps"))
    )
    return counted.filter(F.col("n_overlaps") > 0).select("n_overlaps", "location_key")


def stay_spans(fact: DataFrame) -> DataFrame:
    """Half-open stays ``[start, start + duration s)`` of identified staff."""
    rows = fact.filter((F.col("staff_key") > 0) & (F.col("in_room_duration") > 0))
    return rows.select(
        "location_key",
        "staff_key",
        epoch_micros("event_time").alias("_start"),
        (epoch_micros("event_time") + F.col("in_room_duration").cast("long") * 1_000_000).alias("_end"),
    )


def staff_copresence(fact: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Total time each unordered pair of staff shared a location.

    Both stays are exploded into the buckets they cover and joined on
    (location, bucket); a pair is kept only in the bucket where its shared
    time begins, so it is counted once.
    """
    bucket = F.lit(bucket_seconds * 1_000_000)
    spans = stay_spans(fact).select(
        "*",
        F.explode(
            F.sequence(F.floor(F.col("_start") / bucket), F.floor((F.col("_end") - 1) / bucket))
        ).alias("_bucket"),
    )
    a = spans.select(
        "location_key", "_bucket", F.col("staff_key").alias("staff_a"), F.col("_start").alias("_sa"), F.col("_end").alias("_ea")
    )
    b = spans.select(
        "location_key", "_bucket", F.col("staff_key").alias("staff_b"), F.col("_start").alias("_sb"), F.col("_end").alias("_eb")
    )
    joined = a.join(b, ["location_key", "_bucket"]).filter(F.col("staff_a") < F.col("staff_b"))
    shared_from = F.greatest("_sa", "_sb")
    shared = F.least("_ea", "_eb") - shared_from
    kept = joined.filter((shared > 0) & (F.floor(shared_from / bucket) == F.col("_bucket")))
    return (
        kept.groupBy("staff_a", "staff_b")
        .agg(F.sum(shared).alias("_micros"), F.count(F.lit(1)).alias("n_stay_pairs"))
        .select(
            "staff_a",
            "staff_b",
            F.round(F.col("_micros") / 1_000_000).cast("long").alias("shared_seconds"),
            "n_stay_pairs",
        )
    )
