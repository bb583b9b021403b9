-- Per badge encounter: events, span, places, in-room time and attribution.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fact_key ORDER BY loaded_at DESC) AS version_rank
    FROM fact_activity
),
cur AS (SELECT * EXCLUDE (version_rank) FROM ranked WHERE version_rank = 1)
SELECT summary_id, count(*) AS n_events, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       count(DISTINCT location_key) AS n_locations,
       CAST(coalesce(sum(in_room_duration) FILTER (WHERE in_room_duration > 0), 0) AS BIGINT) AS in_room_seconds,
       coalesce(bool_or(in_room_duration IS NOT NULL AND coalesce(staff_key > 0 OR service_level_key > 0, false)), false) AS attributed
FROM cur WHERE summary_id IS NOT NULL
GROUP BY summary_id
