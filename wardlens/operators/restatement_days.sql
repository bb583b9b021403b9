-- Per load day, the earlier event days that received raw rows.
SELECT CAST(loaded_at AS DATE) AS load_day, date_key, count(*) AS n_rows, count(DISTINCT fact_key) AS n_keys
FROM fact_activity
WHERE CAST(loaded_at AS DATE) > strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE
GROUP BY 1, 2
