"""Column expressions shared by the operators.

All are built from ``pyspark.sql.functions``, so they run inside whole-stage
code generation on the executors; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

SECONDS_PER_DAY = 86400


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: dt.datetime | str | None) -> Column:
    """A ``timestamp_ntz`` literal (NULL for ``None``)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def floor_to_day(c: ColumnLike) -> Column:
    """Midnight of the day of a timestamp, still a ``timestamp_ntz``."""
    return col(c).cast("date").cast("timestamp_ntz")


def valid_at(valid_from: ColumnLike, valid_to: ColumnLike, t: ColumnLike) -> Column:
    """Day-floored validity: ``midnight(from) <= t <= midnight(to)``.

    The bounds are floored to their day but ``t`` is not, so on the last day
    of a version only ``t`` exactly at midnight is inside.  A NULL bound makes
    the test NULL, which a filter treats as false.
    """
    t = col(t)
    return (floor_to_day(valid_from) <= t) & (t <= floor_to_day(valid_to))


def overlaps_half_open(from_a: ColumnLike, to_a: ColumnLike, from_b: ColumnLike, to_b: ColumnLike) -> Column:
    """Half-open periods ``[from, to)`` overlap; a NULL end means no end."""
    a_ends_after_b_starts = col(to_a).isNull() | (col(from_b) < col(to_a))
    b_ends_after_a_starts = col(to_b).isNull() | (col(from_a) < col(to_b))
    return a_ends_after_b_starts & b_ends_after_a_starts


def date_key_of(ts: ColumnLike) -> Column:
    """The ``yyyymmdd`` integer of a timestamp."""
    ts = col(ts)
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def date_of_key(date_key: ColumnLike) -> Column:
    """The date a ``yyyymmdd`` key names."""
    return F.to_date(col(date_key).cast("string"), "yyyyMMdd")


def seconds_past_midnight(ts: ColumnLike) -> Column:
    ts = col(ts)
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("int")


def time_key_of(ts: ColumnLike) -> Column:
    """The time key of a timestamp: ``86400 - seconds past midnight``."""
    return (F.lit(SECONDS_PER_DAY) - seconds_past_midnight(ts)).cast("int")


def start_second(time_key: ColumnLike) -> Column:
    """Seconds-of-day axis of a time key, which falls as the clock advances.

    The unknown key -1 maps to 86401, after every real second.
    """
    return (F.lit(SECONDS_PER_DAY) - col(time_key)).cast("long")


def name_key(c: ColumnLike) -> Column:
    """Matching form of a name: lower case, trailing spaces ignored."""
    return F.lower(F.rtrim(col(c)))


def trimmed_upper(c: ColumnLike) -> Column:
    """Reporting form of a unit or role name: outer spaces removed, upper case."""
    return F.upper(F.trim(col(c)))


def bed_number(bed_name: ColumnLike) -> Column:
    """A bed name read as a whole number.

    Spaces around the digits are ignored and a blank name reads as 0; any
    other text (letters, ``Bay``, NULL) gives NULL.  A number beyond the range
    of a bigint reads as the nearest bigint.
    """
    text = F.trim(col(bed_name))
    farthest = F.when(text.startswith("-"), F.lit(-(2**63))).otherwise(F.lit(2**63 - 1))
    return (
        F.when(text == "", F.lit(0).cast("long"))
        .when(text.rlike(r"^[+-]?[0-9]+$"), F.coalesce(text.try_cast("long"), farthest))
    )


def split_list(c: ColumnLike) -> Column:
    """A comma-separated list as an array, keeping empty tokens."""
    return F.split(col(c), ",", -1)


def concat_strict(*parts: ColumnLike) -> Column:
    """Text concatenation where any NULL part gives NULL."""
    return F.concat(*[col(p) for p in parts])


def hour_label(hour_12: ColumnLike, ampm: ColumnLike) -> Column:
    """A label such as ``7 AM``."""
    return F.concat(col(hour_12), F.lit(" "), col(ampm))


def earlier_of(a: ColumnLike, b: ColumnLike) -> Column:
    """The smaller of two values; if ``a > b`` is unknown, ``a``."""
    a, b = col(a), col(b)
    return F.when(a > b, b).otherwise(a)


def add_duration(ts: ColumnLike, amount: ColumnLike, unit: str) -> Column:
    """``ts`` plus a whole number of hours or seconds."""
    unit = unit.lower()
    if unit not in ("hour", "second"):
        raise ValueError(f"unit must be 'hour' or 'second', not {unit!r}")
    return F.timestamp_add(unit.upper(), col(amount), col(ts))


def boundary_diff(a: ColumnLike, b: ColumnLike, unit: str) -> Column:
    """Number of hour or second boundaries crossed from ``a`` to ``b``.

    Both sides are truncated to the unit first, so 10:59 to 13:00 is three
    hour boundaries although barely two hours elapse.
    """
    unit = unit.lower()
    if unit not in ("hour", "second"):
        raise ValueError(f"unit must be 'hour' or 'second', not {unit!r}")
    step = F.lit(3_600_000_000 if unit == "hour" else 1_000_000)
    return F.floor(epoch_micros(b) / step) - F.floor(epoch_micros(a) / step)


def epoch_seconds(ts: ColumnLike) -> Column:
    """Seconds since 1970-01-01 00:00 of a ``timestamp_ntz``, with fractions."""
    return epoch_micros(ts) / F.lit(1_000_000)


def epoch_micros(ts: ColumnLike) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``, zone-free."""
    return F.timestamp_diff("MICROSECOND", ts_literal(dt.datetime(1970, 1, 1)), col(ts))
