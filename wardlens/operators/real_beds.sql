-- Locations that are patient beds.
SELECT * FROM dim_location l
WHERE l.bed_id > 0 AND l.bed_name <> '0'
  AND (CASE WHEN trim(l.bed_name) = '' THEN 0
            WHEN regexp_full_match(trim(l.bed_name), '[+-]?[0-9]{1,18}') THEN CAST(trim(l.bed_name) AS BIGINT) END < 100
    OR CASE WHEN trim(l.bed_name) = '' THEN 0
            WHEN regexp_full_match(trim(l.bed_name), '[+-]?[0-9]{1,18}') THEN CAST(trim(l.bed_name) AS BIGINT) END > 199)
