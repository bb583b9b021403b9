"""Resolving units, beds and rosters from the effective-dated dimensions.

Report parameters travel as rows of a *request* DataFrame with the columns
``request_id, as_of, facility_key, unit_list, level_list`` (see
:func:`single_request`).  Every resolver joins the dimensions to the requests
with each request's own ``as_of``, so one job can serve one request or
thousands of them.

Validity is day-floored (see :func:`wardlens.functions.columns.valid_at`).
Names match ignoring case and trailing spaces; list tokens are trimmed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens.functions.columns import (
    bed_number,
    concat_strict,
    date_key_of,
    floor_to_day,
    name_key,
    split_list,
    trimmed_upper,
    ts_literal,
    valid_at,
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("as_of", T.TimestampNTZType(), True),
        T.StructField("facility_key", T.LongType(), True),
        T.StructField("unit_list", T.StringType(), True),
        T.StructField("level_list", T.StringType(), True),
        T.StructField("completed_only", T.BooleanType(), True),
    ]
)


def default_as_of():
    """One day before the run time, time of day kept."""
    return F.timestamp_add("DAY", F.lit(-1), F.localtimestamp())


def single_request(
    spark: SparkSession,
    as_of: dt.datetime | str | None,
    unit_list: str | None,
    level_list: str | None,
    facility_key: int = 1,
    completed_only: bool = True,
    request_id: int = 0,
) -> DataFrame:
    """A one-row request DataFrame; a ``None`` date means yesterday at this time."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    rows = [(request_id, as_of, facility_key, unit_list, level_list, completed_only)]
    return with_request_dates(spark.createDataFrame(rows, REQUEST_SCHEMA))


def with_request_dates(requests: DataFrame) -> DataFrame:
    """Fill a NULL ``as_of`` with yesterday-at-this-time and add its ``date_key``."""
    as_of = F.coalesce(F.col("as_of"), default_as_of())
    return requests.withColumn("as_of", as_of).withColumn("date_key", date_key_of("as_of"))


def valid_rows(df: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Rows of an effective-dated table in force at ``as_of`` (day-floored)."""
    return df.filter(valid_at("valid_from", "valid_to", ts_literal(as_of)))


def real_beds(locations: DataFrame) -> DataFrame:
    """Locations that are patient beds.

    Positive ``bed_id``, name not the text ``'0'``, and the name read as a
    whole number below 100 or above 199 (100-199 are equipment and hallway
    spots).  Names that are not whole numbers fail.
    """
    number = bed_number("bed_name")
    return locations.filter(
        (F.col("bed_id") > 0) & (F.col("bed_name") != "0") & ((number < 100) | (number > 199))
    )


def list_tokens(df: DataFrame, list_col: str, id_cols: list[str], keep_null: bool = True) -> DataFrame:
    """One row per comma-separated token of ``list_col``: ``pos`` and ``token``.

    Tokens keep their spaces and case; empty tokens are kept.  A NULL list
    gives one row with ``pos`` 0 and a NULL token when ``keep_null``.
    """
    explode = F.posexplode_outer if keep_null else F.posexplode
    exploded = df.select(*id_cols, explode(split_list(list_col)).alias("pos", "token"))
    return exploded.withColumn("pos", F.coalesce(F.col("pos"), F.lit(0)).cast("int"))


def request_unit_tokens(requests: DataFrame, split_units: bool) -> DataFrame:
    """Trimmed unit names of each request: the whole list or its tokens."""
    carry = ["request_id", "as_of", "facility_key", "date_key"]
    if split_units:
        tokens = list_tokens(requests, "unit_list", carry, keep_null=False)
        tokens = tokens.withColumn("unit_token", F.trim("token"))
    else:
        tokens = requests.select(*carry, F.trim("unit_list").alias("unit_token"))
    return tokens.filter(F.col("unit_token").isNotNull() & (F.col("unit_token") != "")).select(
        *carry, "unit_token"
    )


def request_beds(
    requests: DataFrame,
    zones: DataFrame,
    bridge: DataFrame,
    locations: DataFrame,
    split_units: bool = False,
) -> DataFrame:
    """Real beds of each request's unit (or units) on its date, labelled room-bed.

    Returns ``request_id, date_key, location_key, room_bed``, one row per
    distinct bed and label of a request; a bed in two listed units appears once.
    """
    tokens = request_unit_tokens(requests, split_units)
    zone_rows = zones.select(
        "zone_key", "facility_key", name_key("zone_name").alias("_zone_name"), "valid_from", "valid_to"
    )
    matched = tokens.join(
        zone_rows,
        (tokens.facility_key == zone_rows.facility_key)
        & (F.lower(tokens.unit_token) == zone_rows._zone_name),
    ).filter(valid_at(zone_rows.valid_from, zone_rows.valid_to, tokens.as_of))
    matched = matched.select("request_id", "date_key", "as_of", "zone_key")
    linked = matched.join(bridge.select("zone_key", "location_key", "valid_from", "valid_to"), "zone_key")
    linked = linked.filter(valid_at("valid_from", "valid_to", "as_of")).select(
        "request_id", "date_key", "as_of", "location_key"
    )
    beds = real_beds(locations).select("location_key", "room_name", "bed_name", "valid_from", "valid_to")
    placed = linked.join(beds, "location_key").filter(valid_at("valid_from", "valid_to", "as_of"))
    return placed.select(
        "request_id",
        "date_key",
        "location_key",
        concat_strict("room_name", F.lit("-"), "bed_name").alias("room_bed"),
    ).distinct()


def request_level_tokens(requests: DataFrame) -> DataFrame:
    """Trimmed role names of each request's level list (NULL list: no rows)."""
    carry = ["request_id", "as_of", "facility_key"]
    tokens = list_tokens(requests, "level_list", carry, keep_null=False)
    return tokens.select(*carry, F.trim("token").alias("level_token"))


def request_roles(requests: DataFrame, service_levels: DataFrame, positive_keys: bool = True) -> DataFrame:
    """Roles named by each request, valid at its date: ``request_id, as_of,
    service_level_key, level_name``."""
    tokens = request_level_tokens(requests)
    levels = service_levels.select(
        "service_level_key",
        F.col("service_level_name").alias("level_name"),
        F.col("facility_key").alias("_facility"),
        name_key("service_level_name").alias("_level_name"),
        "valid_from",
        "valid_to",
    )
    if positive_keys:
        levels = levels.filter(F.col("service_level_key") > 0)
    roles = tokens.join(
        levels,
        (tokens.facility_key == levels._facility) & (F.lower(tokens.level_token) == levels._level_name),
    ).filter(valid_at(levels.valid_from, levels.valid_to, tokens.as_of))
    return roles.select("request_id", "as_of", "service_level_key", "level_name").distinct()


def _role_holders(roles: DataFrame, assignments: DataFrame) -> DataFrame:
    held = roles.join(
        assignments.select("staff_key", "service_level_key", "valid_from", "valid_to"), "service_level_key"
    )
    return held.filter(valid_at("valid_from", "valid_to", "as_of") & (F.col("staff_key") > 0))


def level_roster(requests: DataFrame, service_levels: DataFrame, assignments: DataFrame) -> DataFrame:
    """Chosen roles plus the staff holding one of them on the request's date.

    ``request_id, roster_key, is_staff``: role rows carry the role key with
    ``is_staff`` false, staff rows the staff key with ``is_staff`` true.
    """
    roles = request_roles(requests, service_levels)
    role_rows = roles.select("request_id", F.col("service_level_key").alias("roster_key"), F.lit(False).alias("is_staff"))
    staff_rows = _role_holders(roles, assignments).select(
        "request_id", F.col("staff_key").alias("roster_key"), F.lit(True).alias("is_staff")
    )
    return role_rows.unionByName(staff_rows).distinct()


UNKNOWN_USER = "Unknown User"


def role_lists(roles: DataFrame) -> DataFrame:
    """:func:`request_roles` as one row per request: ``request_id``, its ``role_keys`` and its ``roles`` with their names."""
    return roles.groupBy("request_id").agg(
        F.collect_set("service_level_key").alias("role_keys"),
        F.collect_set(F.struct("service_level_key", "level_name")).alias("roles"),
    )


def held_roles(assignments: DataFrame, staff: DataFrame | None = None) -> DataFrame:
    """One row per person: ``staff_key`` and ``held``, the roles with the first and last midnight they apply at.

    With ``staff``, a role enters once for each version of the person's name, while both apply, and carries
    ``staff_name`` (``Last, First``, NULL if a part is NULL).
    """
    first, last = floor_to_day("valid_from"), floor_to_day("valid_to")
    held = assignments.filter(F.col("staff_key") > 0).select(
        "staff_key", "service_level_key", first.alias("first"), last.alias("last"), F.lit(None).cast("string").alias("staff_name")
    ).filter(F.col("first").isNotNull() & F.col("last").isNotNull())
    if staff is not None:
        name = concat_strict("last_name", F.lit(", "), "first_name")
        people = staff.select("staff_key", first.alias("_first"), last.alias("_last"), name.alias("_name"))
        people = people.filter(F.col("_first").isNotNull() & F.col("_last").isNotNull())
        held = held.join(people, "staff_key").select(
            "staff_key",
            "service_level_key",
            F.greatest("first", "_first").alias("first"),
            F.least("last", "_last").alias("last"),
            F.col("_name").alias("staff_name"),
        )
    return held.groupBy("staff_key").agg(
        F.collect_set(F.struct("service_level_key", "first", "last", "staff_name")).alias("held")
    )


def named_roster(
    requests: DataFrame, service_levels: DataFrame, assignments: DataFrame, staff: DataFrame
) -> DataFrame:
    """:func:`level_roster` with display names.

    ``request_id, roster_key, staff_name, level_name, is_staff``.  Staff rows
    read ``Last, First`` from every ``dim_staff`` version valid on the date
    (NULL if a part is NULL), once per chosen role they hold; role rows read
    ``Unknown User``.
    """
    roles = request_roles(requests, service_levels)
    role_rows = roles.select(
        "request_id",
        F.col("service_level_key").alias("roster_key"),
        F.lit(UNKNOWN_USER).alias("staff_name"),
        "level_name",
        F.lit(False).alias("is_staff"),
    )
    holders = _role_holders(roles, assignments).select("request_id", "as_of", "staff_key", "level_name")
    people = staff.select(
        "staff_key",
        concat_strict("last_name", F.lit(", "), "first_name").alias("staff_name"),
        F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"),
    )
    staff_rows = (
        holders.join(people, "staff_key")
        .filter(valid_at("_from", "_to", "as_of"))
        .select(
            "request_id",
            F.col("staff_key").alias("roster_key"),
            "staff_name",
            "level_name",
            F.lit(True).alias("is_staff"),
        )
    )
    return role_rows.unionByName(staff_rows).distinct()


def staff_roster(requests: DataFrame, service_levels: DataFrame, assignments: DataFrame) -> DataFrame:
    """Distinct staff holding a chosen role: ``request_id, staff_key``.

    Unlike :func:`level_roster` there is no test on the sign of the role key.
    """
    roles = request_roles(requests, service_levels, positive_keys=False)
    return _role_holders(roles, assignments).select("request_id", "staff_key").distinct()


def location_units_by_day(
    day_locations: DataFrame, zones: DataFrame, bridge: DataFrame, day_col: str = "day"
) -> DataFrame:
    """Units of each (location_key, day) pair.

    Both the bridge row and the zone row must be valid at midnight of the day.
    ``unit`` is the zone name trimmed and upper-cased; zones that differ only
    in case or spaces are one unit, and exact repeated bridge rows count once.
    Returns ``location_key, <day_col>, facility_key, unit`` (distinct).
    """
    midnight = F.col(day_col).cast("timestamp_ntz")
    links = day_locations.join(
        bridge.select("location_key", "zone_key", F.col("valid_from").alias("_bf"), F.col("valid_to").alias("_bt")),
        "location_key",
    ).filter(valid_at("_bf", "_bt", midnight))
    zone_rows = zones.select(
        "zone_key",
        "facility_key",
        trimmed_upper("zone_name").alias("unit"),
        F.col("valid_from").alias("_zf"),
        F.col("valid_to").alias("_zt"),
    )
    units = links.join(zone_rows, "zone_key").filter(valid_at("_zf", "_zt", midnight))
    return units.select("location_key", day_col, "facility_key", "unit").distinct()


def calendar_days(fact: DataFrame) -> DataFrame:
    """Every calendar day from the fact's first to its last ``date_key``."""
    from wardlens.functions.columns import date_of_key

    bounds = fact.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi"))
    return bounds.select(
        F.explode(F.sequence(date_of_key("lo"), date_of_key("hi"), F.expr("INTERVAL 1 DAY"))).alias("day")
    )


__all__ = [
    "REQUEST_SCHEMA",
    "UNKNOWN_USER",
    "calendar_days",
    "default_as_of",
    "floor_to_day",
    "held_roles",
    "level_roster",
    "list_tokens",
    "location_units_by_day",
    "named_roster",
    "real_beds",
    "request_beds",
    "request_roles",
    "role_lists",
    "single_request",
    "staff_roster",
    "valid_rows",
    "with_request_dates",
]


def unit_name_matches(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Each requested unit token matched to the zones of the request's
    facility, whatever their validity.

    ``request_id, pos, token, zone_key, zone_name, valid_from``; the token is
    trimmed and matched ignoring case and the zone name's trailing spaces.
    Empty tokens, unknown names and NULL lists give no rows.
    """
    tokens = list_tokens(requests, "unit_list", ["request_id", "facility_key"], keep_null=False)
    tokens = tokens.select("request_id", "facility_key", "pos", F.trim("token").alias("token")).filter(
        F.col("token") != ""
    )
    zone_rows = zones.select(
        "zone_key",
        "zone_name",
        "valid_from",
        F.col("facility_key").alias("_facility"),
        name_key("zone_name").alias("_name"),
    )
    matched = tokens.join(
        zone_rows,
        (tokens.facility_key == zone_rows._facility) & (F.lower(tokens.token) == zone_rows._name),
    )
    return matched.select("request_id", "pos", "token", "zone_key", "zone_name", "valid_from")
