-- Roles RN, PCT, LPN of facility 1 valid at 2026-02-16 12:00 (key > 0), plus
-- the staff (key > 0) holding one of them then.
WITH params AS (SELECT TIMESTAMP '2026-02-16 12:00:00' AS t),
tok AS (SELECT trim(unnest(string_split('RN, PCT, LPN', ','))) AS token),
roles AS (
    SELECT DISTINCT sl.service_level_key AS k
    FROM dim_service_level sl, tok, params
    WHERE lower(rtrim(sl.service_level_name)) = lower(tok.token)
      AND sl.facility_key = 1 AND sl.service_level_key > 0
      AND CAST(CAST(sl.valid_from AS DATE) AS TIMESTAMP) <= params.t
      AND params.t <= CAST(CAST(sl.valid_to AS DATE) AS TIMESTAMP)
)
SELECT k AS roster_key, false AS is_staff FROM roles
UNION
SELECT DISTINCT a.staff_key, true
FROM dim_staff_service_level a JOIN roles ON a.service_level_key = roles.k, params
WHERE a.staff_key > 0
  AND CAST(CAST(a.valid_from AS DATE) AS TIMESTAMP) <= params.t
  AND params.t <= CAST(CAST(a.valid_to AS DATE) AS TIMESTAMP)
