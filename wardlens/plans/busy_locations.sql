-- Attributed in-room events with a summary id per location, over the whole
-- current fact, kept when the count is above one.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fact_key ORDER BY loaded_at DESC) AS version_rank
    FROM fact_activity
),
cur AS (SELECT * EXCLUDE (version_rank) FROM ranked WHERE version_rank = 1)
SELECT location_key, count(summary_id) AS n_events
FROM cur
WHERE in_room_duration IS NOT NULL AND (staff_key > 0 OR service_level_key > 0)
GROUP BY location_key
HAVING count(summary_id) > 1
