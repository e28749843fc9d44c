-- Mean daily sleep value and sleep user-days per weekday.
WITH ds AS (
    SELECT id, CAST(ts AS DATE) AS day, avg(CAST(value AS DOUBLE)) AS sleep_score, count(*) AS readings
    FROM minute_sleep WHERE value IS NOT NULL AND id IS NOT NULL GROUP BY 1, 2
)
SELECT dayname(day) AS day_of_week, CAST(dayofweek(day) + 1 AS INTEGER) AS day_num, count(*) AS user_days,
       avg(sleep_score) AS mean_sleep_score, CAST(sum(readings) AS BIGINT) AS readings
FROM ds GROUP BY 1, 2 ORDER BY day_num
