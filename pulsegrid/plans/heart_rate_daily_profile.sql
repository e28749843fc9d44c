-- Per user and day: readings, mean, minimum and maximum heart rate.
SELECT id, CAST(ts AS DATE) AS day, count(value) AS readings, avg(value) AS mean_bpm,
       min(value) AS min_bpm, max(value) AS max_bpm
FROM heart_rate_seconds GROUP BY 1, 2
