-- Real beds of unit ICU of facility 1 valid at 2026-02-16 12:00, labelled room-bed.
WITH params AS (SELECT TIMESTAMP '2026-02-16 12:00:00' AS t)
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
