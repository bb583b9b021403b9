-- Ordered pairs of stays at one location, by different people or roles, with
-- durations read as hours, the second starting inside the first, and more
-- than 2 hour boundaries between its start and the earlier end.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fact_key ORDER BY loaded_at DESC) AS version_rank
    FROM fact_activity
),
cur AS (SELECT * EXCLUDE (version_rank) FROM ranked WHERE version_rank = 1),
iv AS (
    SELECT location_key, staff_key, service_level_key, event_time AS st,
           event_time + to_hours(in_room_duration) AS en
    FROM cur WHERE in_room_duration > 2 AND staff_key > 0
)
SELECT count(*) AS n_overlaps, a.location_key
FROM iv a JOIN iv b ON a.location_key = b.location_key
 AND (a.staff_key <> b.staff_key OR a.service_level_key <> b.service_level_key)
 AND b.st BETWEEN a.st AND a.en
WHERE date_diff('hour', b.st, CASE WHEN a.en > b.en THEN b.en ELSE a.en END) > 2
GROUP BY a.location_key
