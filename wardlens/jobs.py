"""Packaged jobs: each reads the warehouse tables of a folder and returns a
DataFrame (``job(spark, folder)``).

The report jobs run with the sample arguments below (one unit on one day);
call the functions of :mod:`wardlens.plans.reports` directly for other
arguments.  Jobs that must keep their result write it under the session's
shared folder (see :mod:`wardlens.sources.storage`) and return what they
wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators import dimensions as D
from wardlens.operators import exposure as E
from wardlens.operators import overlap as O
from wardlens.operators import quality as Q
from wardlens.operators import stitching as S
from wardlens.operators import timeline
from wardlens.plans import analytics as A
from wardlens.plans import batch as B
from wardlens.plans import loading as L
from wardlens.plans import forecast, refresh, restatement_audit, staff_levels
from wardlens.plans import reports as R
from wardlens.sources.sinks import read_table, write_partitioned
from wardlens.sources.storage import new_output_path, resumable_path
from wardlens.sources.warehouse import Warehouse, open_warehouse

# Sample report arguments.
AS_OF = dt.datetime(2026, 2, 16, 12, 0, 0)
DAY_KEY = 20260216
UNIT = "ICU"
UNITS = "ICU, ED"
LEVELS = "RN, PCT, LPN"
FACILITY = 1
DRAFT_FACILITY = 5
ROLE_ONLY_UNIT = "ED"
RANGE_FIRST = dt.date(2026, 2, 1)
RANGE_LAST = dt.date(2026, 2, 28)

# The first exposed person of the traced infection, and since when.
EXPOSED_STAFF = 1
EXPOSED_SINCE = dt.datetime(2026, 2, 1)

# Deliveries from here on refresh what was published before.
LATE_SINCE = dt.datetime(2026, 3, 1)

# The two weeks from here on show how good a forecast is.
FORECAST_TEST = dt.date(2026, 3, 18)


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return open_warehouse(spark, folder)


def _request(wh: Warehouse, unit: str | None, facility: int = FACILITY) -> DataFrame:
    return D.single_request(wh.spark, AS_OF, unit, LEVELS, facility)


def _visits(wh: Warehouse) -> DataFrame:
    return S.stitch_visits(wh.current_fact)


def _qualifying(wh: Warehouse) -> DataFrame:
    return A.qualifying_visits(_visits(wh), wh.dim_time)


# -- current fact and quality -------------------------------------------------


def fact_current(spark: SparkSession, folder: str) -> DataFrame:
    return L.write_current_fact(_wh(spark, folder), new_output_path(spark, "fact_current"))


def fact_day_extract(spark: SparkSession, folder: str) -> DataFrame:
    return L.extract_day(_wh(spark, folder), DAY_KEY, new_output_path(spark, "fact_days"))


def fact_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return L.quarantine_rejects(_wh(spark, folder), new_output_path(spark, "fact_quarantine"))


def fact_daily_quality(spark: SparkSession, folder: str) -> DataFrame:
    return Q.fact_daily_quality(_wh(spark, folder).raw_fact)


def orphan_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return Q.orphan_dimension_keys(
        wh.current_fact, wh.dim_location, wh.dim_staff, wh.dim_service_level, wh.dim_detail_desc
    )


def date_time_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return Q.date_time_key_check(_wh(spark, folder).current_fact)


def restatement_days(spark: SparkSession, folder: str) -> DataFrame:
    return Q.restatement_days(_wh(spark, folder).raw_fact)


def dimension_version_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return Q.dimension_version_overlaps(wh.dim_zone, wh.dim_location, wh.dim_staff)


# -- dimensions ---------------------------------------------------------------


def valid_locations_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return D.valid_rows(_wh(spark, folder).dim_location, AS_OF)


def real_beds(spark: SparkSession, folder: str) -> DataFrame:
    return D.real_beds(_wh(spark, folder).dim_location)


def unit_beds(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    beds = D.request_beds(_request(wh, UNIT), wh.dim_zone, wh.dim_zone_location, wh.dim_location)
    return beds.select("location_key", "room_bed")


def multi_unit_beds(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    req = _request(wh, UNITS, DRAFT_FACILITY)
    beds = D.request_beds(req, wh.dim_zone, wh.dim_zone_location, wh.dim_location, split_units=True)
    return beds.select("location_key", "room_bed").distinct()


def level_roster(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    roster = D.level_roster(_request(wh, UNIT), wh.dim_service_level, wh.dim_staff_service_level)
    return roster.select("roster_key", "is_staff")


def named_roster(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    roster = D.named_roster(_request(wh, UNIT), wh.dim_service_level, wh.dim_staff_service_level, wh.dim_staff)
    return roster.select("roster_key", "staff_name", "level_name", "is_staff")


def staff_roster(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    req = _request(wh, UNITS, DRAFT_FACILITY)
    return D.staff_roster(req, wh.dim_service_level, wh.dim_staff_service_level).select("staff_key")


def level_list_tokens(spark: SparkSession, folder: str) -> DataFrame:
    requests = _wh(spark, folder).report_requests
    return D.list_tokens(requests, "level_list", ["request_id"]).select("request_id", "pos", "token")


def unit_name_match(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return D.unit_name_matches(wh.report_requests, wh.dim_zone)


def bed_census_by_day(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return A.bed_census_by_day(wh.current_fact, wh.dim_zone, wh.dim_zone_location, wh.dim_location)


def staff_roles_by_day(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return A.staff_roles_by_day(wh.current_fact, wh.dim_staff_service_level, wh.dim_service_level)


# -- segments and stitching ---------------------------------------------------


def day_segments(spark: SparkSession, folder: str) -> DataFrame:
    return R.day_segments(_wh(spark, folder), AS_OF, UNIT, LEVELS, FACILITY)


def either_key_matches(spark: SparkSession, folder: str) -> DataFrame:
    return R.either_key_matches(_wh(spark, folder), AS_OF, LEVELS, FACILITY)


def segment_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return S.segment_sequence(_wh(spark, folder).current_fact)


def adjacent_segment_links(spark: SparkSession, folder: str) -> DataFrame:
    return S.adjacent_links(_wh(spark, folder).current_fact)


def linked_segment_chains(spark: SparkSession, folder: str) -> DataFrame:
    return S.linked_chains(_wh(spark, folder).current_fact)


def running_visit_duration(spark: SparkSession, folder: str) -> DataFrame:
    return S.running_visit_duration(_wh(spark, folder).current_fact)


def stitch_visits(spark: SparkSession, folder: str) -> DataFrame:
    return _visits(_wh(spark, folder))


def stitch_visits_last_anchor(spark: SparkSession, folder: str) -> DataFrame:
    return S.stitch_visits_last_anchor(_wh(spark, folder).current_fact)


def qualifying_visits(spark: SparkSession, folder: str) -> DataFrame:
    return _qualifying(_wh(spark, folder))


def visit_duration_labels(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return R.label_visits(_visits(wh), wh.dim_time).select("first_fact_key", "start_time", "time_in_room")


def visit_gap_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return A.visit_gap_sensitivity(wh.current_fact, wh.dim_zone, wh.dim_zone_location)


# -- reports ------------------------------------------------------------------


def hourly_bed_visits(spark: SparkSession, folder: str) -> DataFrame:
    return R.hourly_bed_visits(_wh(spark, folder), AS_OF, UNIT, LEVELS, FACILITY)


def hourly_bed_visits_all_activity(spark: SparkSession, folder: str) -> DataFrame:
    return R.hourly_bed_visits_all_activity(_wh(spark, folder), AS_OF, UNIT, LEVELS, FACILITY)


def hourly_bed_visits_preview(spark: SparkSession, folder: str) -> DataFrame:
    return R.hourly_bed_visits_preview(_wh(spark, folder), AS_OF, UNITS, LEVELS, DRAFT_FACILITY)


def hourly_staff_visits_units(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return R.hourly_staff_visits_units(
        wh, AS_OF, UNITS, LEVELS, new_output_path(spark, "hourly_staff_result"), DRAFT_FACILITY
    )


def visit_detail(spark: SparkSession, folder: str) -> DataFrame:
    return R.visit_detail(_wh(spark, folder), AS_OF, UNIT, LEVELS, FACILITY)


def visit_detail_dedup_matches(spark: SparkSession, folder: str) -> DataFrame:
    return R.visit_detail(_wh(spark, folder), AS_OF, UNIT, LEVELS, FACILITY, dedupe_matches=True)


def role_only_visit_detail(spark: SparkSession, folder: str) -> DataFrame:
    return R.role_only_visit_detail(_wh(spark, folder), AS_OF, ROLE_ONLY_UNIT, FACILITY)


def visit_detail_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return B.visit_detail_date_range(
        _wh(spark, folder), RANGE_FIRST, RANGE_LAST, UNIT, LEVELS, FACILITY, new_output_path(spark, "visit_detail_days")
    )


def hourly_request_batch(spark: SparkSession, folder: str) -> DataFrame:
    return B.hourly_request_batch(_wh(spark, folder), resumable_path(spark, folder, "hourly_requests"))


def report_request_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    return B.report_request_dispatch(_wh(spark, folder), resumable_path(spark, folder, "dispatched_requests"))


def visit_detail_request_batch(spark: SparkSession, folder: str) -> DataFrame:
    return B.visit_detail_request_batch(_wh(spark, folder), resumable_path(spark, folder, "detail_requests"))


def daily_unit_hourly_visits(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    path = new_output_path(spark, "daily_unit_hourly_visits")
    counts = B.daily_unit_hourly_visits(wh, FACILITY)
    write_partitioned(counts, path, ["date_key"])
    stored = read_table(spark, path, counts.schema)
    return stored.select(
        F.col("date_key").cast("int").alias("date_key"), "unit", "location_key", "room_bed", "hour_of_day", "num_of_staff"
    )


def summary_event_trail(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return R.summary_event_trail(wh.current_fact, wh.dim_detail_desc)


def busy_locations(spark: SparkSession, folder: str) -> DataFrame:
    return R.busy_locations(_wh(spark, folder).current_fact)


def busy_locations_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return R.busy_locations(_wh(spark, folder).current_fact, by_day=True).select("date_key", "location_key", "n_events")


def summary_totals(spark: SparkSession, folder: str) -> DataFrame:
    return A.summary_totals(_wh(spark, folder).current_fact)


# -- overlaps -----------------------------------------------------------------


def presence_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return O.presence_intervals(_wh(spark, folder).current_fact, unit="hour")


def overlap_counts_hour(spark: SparkSession, folder: str) -> DataFrame:
    intervals = O.presence_intervals(_wh(spark, folder).current_fact, unit="hour")
    return O.overlap_counts(intervals, unit="hour")


def approx_overlap_counts_hour(spark: SparkSession, folder: str) -> DataFrame:
    counts = overlap_counts_hour(spark, folder)
    return counts.select(F.col("n_overlaps").alias("approx_overlaps"), "location_key")


def overlap_counts_second(spark: SparkSession, folder: str) -> DataFrame:
    intervals = O.presence_intervals(_wh(spark, folder).current_fact, unit="second")
    return O.overlap_counts(intervals, unit="second")


def overlap_pairs(spark: SparkSession, folder: str) -> DataFrame:
    intervals = O.presence_intervals(_wh(spark, folder).current_fact, unit="second")
    return O.overlap_pairs(intervals, unit="second")


def overlap_counts_by_unit_day(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    pairs = O.overlap_pairs(O.presence_intervals(wh.current_fact, unit="second"), unit="second")
    return A.overlap_counts_by_unit_day(pairs, wh.dim_zone, wh.dim_zone_location)


def staff_copresence_totals(spark: SparkSession, folder: str) -> DataFrame:
    return O.staff_copresence(_wh(spark, folder).current_fact)


# -- visit analytics ----------------------------------------------------------


def staff_daily_visit_totals(spark: SparkSession, folder: str) -> DataFrame:
    return A.staff_daily_visit_totals(_visits(_wh(spark, folder)))


def bed_daily_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return A.bed_daily_occupancy(_qualifying(_wh(spark, folder)))


def unit_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return A.unit_hour_profile(_qualifying(wh), wh.current_fact, wh.dim_zone, wh.dim_zone_location)


def visit_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return A.visit_duration_histogram(_visits(wh), wh.dim_service_level)


def approx_visit_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return A.visit_duration_quantiles(_visits(wh), wh.dim_service_level)


def staff_room_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return A.staff_room_sequence(_qualifying(_wh(spark, folder)))


def unknown_user_share(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return A.unknown_user_share(wh.current_fact, wh.dim_zone, wh.dim_zone_location)


def top_busy_beds_per_unit(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return A.top_busy_beds_per_unit(_qualifying(wh), wh.dim_location, wh.dim_zone, wh.dim_zone_location)


def approx_hourly_distinct_starts(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_hourly_distinct_starts(_qualifying(_wh(spark, folder)))


def approx_top_busy_locations(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_busy_locations(R.busy_locations(_wh(spark, folder).current_fact))


def approx_distinct_staff_per_unit_day(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return A.distinct_staff_per_unit_day(wh.current_fact, wh.dim_zone, wh.dim_zone_location)


def missed_rounding_hours(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    beds = A.unit_bed_days(wh.current_fact, wh.dim_zone, wh.dim_zone_location, wh.dim_location)
    return A.missed_rounding_hours(_qualifying(wh), beds)


def hand_hygiene_by_unit_day(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return A.hand_hygiene_by_unit_day(wh.current_fact, wh.dim_detail_desc, wh.dim_zone, wh.dim_zone_location)


def staff_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.staff_timeline(_wh(spark, folder).current_fact)


def unit_staff_levels_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return staff_levels.unit_staff_levels_by_hour(wh.current_fact, wh.dim_zone, wh.dim_zone_location)


def unit_visit_forecast(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    history = forecast.unit_hour_visits(_qualifying(wh), wh.dim_zone, wh.dim_zone_location)
    last_day = wh.raw_fact.agg(F.max(F.to_date("event_time"))).first()[0]
    return forecast.unit_visit_forecast(history, FORECAST_TEST, last_day, new_output_path(spark, "unit_visit_forecast"))


# -- infection control and late deliveries -------------------------------------


def exposure_tracing(spark: SparkSession, folder: str) -> DataFrame:
    return E.trace_exposure(_wh(spark, folder).current_fact, EXPOSED_STAFF, EXPOSED_SINCE)


def incremental_report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.refresh_late_deliveries(_wh(spark, folder), new_output_path(spark, "published_counts"), LATE_SINCE, FACILITY)


def report_restatement_audit(spark: SparkSession, folder: str) -> DataFrame:
    return restatement_audit.report_restatement_audit(_wh(spark, folder))
