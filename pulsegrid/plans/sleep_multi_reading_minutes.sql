-- User-minutes with two or more sleep readings.
SELECT id, date_trunc('minute', ts) AS minute, count(*) AS readings,
       count(DISTINCT value) AS distinct_values, min(ts) AS first_ts, max(ts) AS last_ts
FROM minute_sleep
WHERE id IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 2
