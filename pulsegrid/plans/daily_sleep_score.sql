-- Mean raw sleep value per user and calendar day.
SELECT id, CAST(ts AS DATE) AS day, avg(CAST(value AS DOUBLE)) AS sleep_score, count(*) AS readings
FROM minute_sleep
WHERE value IS NOT NULL
GROUP BY 1, 2
