-- Visits of the whole current fact: consecutive positive-duration segments of
-- one day, location and person, linked when person and role are equal and
-- non-NULL and the gap to the previous segment's end is below 10 seconds.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fact_key ORDER BY loaded_at DESC) AS version_rank
    FROM fact_activity
),
cur AS (SELECT * EXCLUDE (version_rank) FROM ranked WHERE version_rank = 1),
seg AS (
    SELECT *, 86400 - time_key AS s, 86400 - time_key + in_room_duration AS e
    FROM cur WHERE in_room_duration > 0
),
lagged AS (
    SELECT *,
        lag(e) OVER w AS prev_end,
        lag(staff_key) OVER w AS prev_staff,
        lag(service_level_key) OVER w AS prev_role,
        row_number() OVER w AS seq
    FROM seg
    WINDOW w AS (PARTITION BY date_key, location_key, staff_key ORDER BY s, fact_key)
),
flagged AS (
    SELECT *, CASE WHEN prev_staff = staff_key AND prev_role = service_level_key AND s - prev_end < 10
                   THEN 0 ELSE 1 END AS starts_visit
    FROM lagged
),
numbered AS (
    SELECT *, sum(starts_visit) OVER (PARTITION BY date_key, location_key, staff_key ORDER BY seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no
    FROM flagged
)
SELECT date_key, location_key, staff_key,
       arg_min(service_level_key, seq) AS service_level_key,
       arg_min(time_key, seq) AS start_time_key,
       CAST(sum(in_room_duration) AS BIGINT) AS duration,
       count(*) AS n_segments,
       arg_min(fact_key, seq) AS first_fact_key
FROM numbered
GROUP BY date_key, location_key, staff_key, visit_no
