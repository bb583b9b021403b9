"""Declared schemas of the warehouse tables.

Reading with a declared schema (instead of inferring it) keeps types stable
across files and lets a missing column fail loudly at planning time.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_LONG = T.LongType()
_INT = T.IntegerType()
_STR = T.StringType()


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


FACT_ACTIVITY = _fields(
    ("fact_key", _LONG),
    ("summary_id", _LONG),
    ("detail_desc_key", _LONG),
    ("location_key", _LONG),
    ("staff_key", _LONG),
    ("service_level_key", _LONG),
    ("event_time", _TS),
    ("date_key", _INT),
    ("time_key", _INT),
    ("in_room_duration", _INT),
    ("complete", T.BooleanType()),
    ("loaded_at", _TS),
)

DIM_ZONE = _fields(
    ("zone_key", _LONG),
    ("zone_name", _STR),
    ("facility_key", _LONG),
    ("valid_from", _TS),
    ("valid_to", _TS),
)

DIM_ZONE_LOCATION = _fields(
    ("zone_key", _LONG),
    ("location_key", _LONG),
    ("valid_from", _TS),
    ("valid_to", _TS),
)

DIM_LOCATION = _fields(
    ("location_key", _LONG),
    ("room_name", _STR),
    ("bed_name", _STR),
    ("bed_id", _LONG),
    ("valid_from", _TS),
    ("valid_to", _TS),
)

DIM_SERVICE_LEVEL = _fields(
    ("service_level_key", _LONG),
    ("service_level_name", _STR),
    ("facility_key", _LONG),
    ("valid_from", _TS),
    ("valid_to", _TS),
)

DIM_STAFF = _fields(
    ("staff_key", _LONG),
    ("first_name", _STR),
    ("last_name", _STR),
    ("valid_from", _TS),
    ("valid_to", _TS),
)

DIM_STAFF_SERVICE_LEVEL = _fields(
    ("staff_key", _LONG),
    ("service_level_key", _LONG),
    ("valid_from", _TS),
    ("valid_to", _TS),
)

DIM_TIME = _fields(
    ("time_key", _INT),
    ("seconds_past_midnight", _INT),
    ("time_of_day", _STR),
    ("hour_of_day", _STR),
    ("hour_12", _STR),
    ("ampm", _STR),
    ("minute_of_hour", _STR),
    ("second_of_minute", _STR),
)

DIM_DETAIL_DESC = _fields(
    ("detail_desc_key", _LONG),
    ("activity_type_desc", _STR),
)

REPORT_REQUESTS = _fields(
    ("request_id", _LONG),
    ("requested_at", _TS),
    ("report_name", _STR),
    ("as_of", _TS),
    ("facility_key", _LONG),
    ("unit_list", _STR),
    ("level_list", _STR),
)

TABLES: dict[str, T.StructType] = {
    "fact_activity": FACT_ACTIVITY,
    "dim_zone": DIM_ZONE,
    "dim_zone_location": DIM_ZONE_LOCATION,
    "dim_location": DIM_LOCATION,
    "dim_service_level": DIM_SERVICE_LEVEL,
    "dim_staff": DIM_STAFF,
    "dim_staff_service_level": DIM_STAFF_SERVICE_LEVEL,
    "dim_time": DIM_TIME,
    "dim_detail_desc": DIM_DETAIL_DESC,
    "report_requests": REPORT_REQUESTS,
}

FACT_COLUMNS: list[str] = FACT_ACTIVITY.fieldNames()

# Report output shapes.
HOURLY_REPORT = "room_bed string, num_of_staff bigint, hours string, hour_of_day string"
VISIT_DETAIL_REPORT = "room_bed string, start_time string, name string, time_in_room string"
HOURLY_STAFF_RESULT = _fields(
    ("hour_of_day", _INT),
    ("hours", _STR),
    ("room_bed", _STR),
    ("num_of_staff", _INT),
)
