-- Mean heart rate and distinct users per hour of the day.
SELECT CAST(hour(ts) AS INTEGER) AS hour_of_day, count(value) AS readings, avg(value) AS mean_bpm,
       count(DISTINCT id) FILTER (WHERE value IS NOT NULL) AS users
FROM heart_rate_seconds GROUP BY 1
