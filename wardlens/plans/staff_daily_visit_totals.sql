-- Per identified person and day: visits, qualifying visits, seconds and rooms.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fact_key ORDER BY loaded_at DESC) AS version_rank
    FROM fact_activity
),
cur AS (SELECT * EXCLUDE (version_rank) FROM ranked WHERE version_rank = 1),
seg AS (SELECT *, 86400 - time_key AS s, 86400 - time_key + in_room_duration AS e FROM cur WHERE in_room_duration > 0),
lagged AS (
    SELECT *, lag(e) OVER w AS prev_end, lag(staff_key) OVER w AS prev_staff,
           lag(service_level_key) OVER w AS prev_role, row_number() OVER w AS seq
    FROM seg WINDOW w AS (PARTITION BY date_key, location_key, staff_key ORDER BY s, fact_key)
),
numbered AS (
    SELECT *, sum(CASE WHEN prev_staff = staff_key AND prev_role = service_level_key AND s - prev_end < 10 THEN 0 ELSE 1 END)
              OVER (PARTITION BY date_key, location_key, staff_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no
    FROM lagged
),
visits AS (
    SELECT date_key, location_key, staff_key, sum(in_room_duration) AS duration
    FROM numbered GROUP BY date_key, location_key, staff_key, visit_no
)
SELECT date_key, staff_key, count(*) AS n_visits, count(*) FILTER (WHERE duration >= 120) AS n_qualifying,
       CAST(sum(duration) AS BIGINT) AS total_seconds, count(DISTINCT location_key) AS n_locations
FROM visits WHERE staff_key > 0
GROUP BY date_key, staff_key
