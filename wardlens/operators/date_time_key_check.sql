-- Current segments whose date or time key disagrees with their event time.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fact_key ORDER BY loaded_at DESC) AS version_rank
    FROM fact_activity
),
cur AS (SELECT * EXCLUDE (version_rank) FROM ranked WHERE version_rank = 1),
checked AS (
    SELECT fact_key, event_time, date_key, time_key,
           CAST(strftime(event_time, '%Y%m%d') AS INTEGER) AS expected_date_key,
           CAST(86400 - (hour(event_time) * 3600 + minute(event_time) * 60 + second(event_time)) AS INTEGER) AS expected_time_key
    FROM cur
)
SELECT * FROM checked WHERE date_key <> expected_date_key OR time_key <> expected_time_key
