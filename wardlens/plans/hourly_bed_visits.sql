-- Hourly visit counts of unit ICU of facility 1 on 2026-02-16 (as of noon),
-- roles RN, PCT, LPN, completed activity, gap 10, minimum 120: every second
-- of the day left-joined to the visit starts and grouped by bed and hour.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fact_key ORDER BY loaded_at DESC) AS version_rank
    FROM fact_activity
),
cur AS (SELECT * EXCLUDE (version_rank) FROM ranked WHERE version_rank = 1),
params AS (SELECT TIMESTAMP '2026-02-16 12:00:00' AS t),
tok AS (SELECT trim(unnest(string_split('RN, PCT, LPN', ','))) AS token),
roles AS (
    SELECT DISTINCT sl.service_level_key AS k
    FROM dim_service_level sl, tok, params
    WHERE lower(rtrim(sl.service_level_name)) = lower(tok.token)
      AND sl.facility_key = 1 AND sl.service_level_key > 0
      AND CAST(CAST(sl.valid_from AS DATE) AS TIMESTAMP) <= params.t
      AND params.t <= CAST(CAST(sl.valid_to AS DATE) AS TIMESTAMP)
),
staff AS (
    SELECT DISTINCT a.staff_key AS k
    FROM dim_staff_service_level a JOIN roles ON a.service_level_key = roles.k, params
    WHERE a.staff_key > 0
      AND CAST(CAST(a.valid_from AS DATE) AS TIMESTAMP) <= params.t
      AND params.t <= CAST(CAST(a.valid_to AS DATE) AS TIMESTAMP)
),
beds AS (
    SELECT DISTINCT l.location_key, l.room_name || '-' || l.bed_name AS room_bed
    FROM dim_zone z
    JOIN dim_zone_location zl ON zl.zone_key = z.zone_key
    JOIN dim_location l ON l.location_key = zl.location_key, params
    WHERE z.facility_key = 1 AND lower(rtrim(z.zone_name)) = lower(trim('ICU'))
      AND CAST(CAST(z.valid_from AS DATE) AS TIMESTAMP) <= params.t AND params.t <= CAST(CAST(z.valid_to AS DATE) AS TIMESTAMP)
      AND CAST(CAST(zl.valid_from AS DATE) AS TIMESTAMP) <= params.t AND params.t <= CAST(CAST(zl.valid_to AS DATE) AS TIMESTAMP)
      AND CAST(CAST(l.valid_from AS DATE) AS TIMESTAMP) <= params.t AND params.t <= CAST(CAST(l.valid_to AS DATE) AS TIMESTAMP)
      AND l.bed_id > 0 AND l.bed_name <> '0'
      AND (CASE WHEN trim(l.bed_name) = '' THEN 0
                WHEN regexp_full_match(trim(l.bed_name), '[+-]?[0-9]{1,18}') THEN CAST(trim(l.bed_name) AS BIGINT) END < 100
        OR CASE WHEN trim(l.bed_name) = '' THEN 0
                WHEN regexp_full_match(trim(l.bed_name), '[+-]?[0-9]{1,18}') THEN CAST(trim(l.bed_name) AS BIGINT) END > 199)
),
day_rows AS (
    SELECT f.*, b.room_bed FROM cur f JOIN beds b ON b.location_key = f.location_key
    WHERE f.date_key = 20260216 AND f.in_room_duration > 0 AND f.complete
),
entries AS (
    SELECT d.*, 'staff' AS arm FROM day_rows d JOIN staff ON d.staff_key = staff.k
    UNION ALL
    SELECT d.*, 'role' AS arm FROM day_rows d JOIN roles ON d.service_level_key = roles.k
),
lagged AS (
    SELECT *, 86400 - time_key AS s,
        lag(86400 - time_key + in_room_duration) OVER w AS prev_end,
        lag(staff_key) OVER w AS prev_staff,
        lag(service_level_key) OVER w AS prev_role,
        row_number() OVER w AS seq
    FROM entries
    WINDOW w AS (PARTITION BY location_key, staff_key ORDER BY 86400 - time_key, fact_key, arm)
),
numbered AS (
    SELECT *, sum(CASE WHEN prev_staff = staff_key AND prev_role = service_level_key AND s - prev_end < 10
                       THEN 0 ELSE 1 END)
              OVER (PARTITION BY location_key, staff_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no
    FROM lagged
),
visits AS (
    SELECT location_key, max(room_bed) AS room_bed, arg_min(time_key, seq) AS start_key
    FROM numbered GROUP BY location_key, staff_key, visit_no
    HAVING sum(in_room_duration) >= 120
)
SELECT max(v.room_bed) AS room_bed, count(DISTINCT v.start_key) AS num_of_staff,
       max(t.hour_12) || ' ' || max(t.ampm) AS hours, t.hour_of_day
FROM dim_time t LEFT JOIN visits v ON v.start_key = t.time_key
GROUP BY v.location_key, t.hour_of_day
HAVING CAST(t.hour_of_day AS INTEGER) >= 0
ORDER BY 1 NULLS FIRST, 4
