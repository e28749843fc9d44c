-- Exact mean, rows, minimum and maximum per user and clock minute.
SELECT id, date_trunc('minute', ts) AS minute, avg(value) AS heart_rate, count(*) AS readings,
       min(value) AS min_value, max(value) AS max_value
FROM heart_rate_seconds
GROUP BY 1, 2
