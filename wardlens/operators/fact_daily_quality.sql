-- Daily profile of the raw feed.
WITH counts AS (
    SELECT date_key, count(*) AS raw_rows,
        count(*) FILTER (WHERE staff_key IS NULL) AS null_staff,
        count(*) FILTER (WHERE in_room_duration IS NULL) AS null_duration,
        count(*) FILTER (WHERE in_room_duration <= 0) AS nonpositive_duration,
        count(*) FILTER (WHERE in_room_duration >= 86400) AS over_a_day,
        count(*) FILTER (WHERE complete IS NULL OR NOT complete) AS incomplete,
        count(*) FILTER (WHERE time_key = -1) AS unknown_time,
        count(*) FILTER (WHERE loaded_at >= event_time + INTERVAL 1 DAY) AS late_rows
    FROM fact_activity GROUP BY date_key
),
versions AS (
    SELECT date_key, fact_key, count(*) AS n FROM (SELECT DISTINCT * FROM fact_activity) GROUP BY date_key, fact_key
),
keyed AS (
    SELECT date_key, sum(n) AS distinct_rows, count(*) AS distinct_keys,
           count(*) FILTER (WHERE n > 1) AS corrected_keys
    FROM versions GROUP BY date_key
)
SELECT c.date_key, c.raw_rows, k.distinct_keys, c.raw_rows - k.distinct_rows AS exact_repeats, k.corrected_keys,
       c.null_staff, c.null_duration, c.nonpositive_duration, c.over_a_day, c.incomplete, c.unknown_time, c.late_rows
FROM counts c JOIN keyed k USING (date_key)
