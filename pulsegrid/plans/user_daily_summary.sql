-- One row per user and day of daily_activity with sleep, heart rate and weight.
WITH d AS (
    SELECT id, activity_date, total_steps AS steps, total_distance AS distance_km, calories FROM (
        SELECT *, row_number() OVER (PARTITION BY id, activity_date
                                     ORDER BY total_steps DESC NULLS LAST, total_distance DESC NULLS LAST,
                                              calories DESC NULLS LAST) AS rn
        FROM daily_activity WHERE id IS NOT NULL) WHERE rn = 1
), s AS (
    SELECT id, CAST(ts AS DATE) AS activity_date, avg(CAST(value AS DOUBLE)) AS sleep_score
    FROM minute_sleep WHERE value IS NOT NULL GROUP BY 1, 2
), h AS (
    SELECT id, CAST(ts AS DATE) AS activity_date, avg(value) AS avg_heart_rate, count(value) AS heart_rate_readings
    FROM heart_rate_seconds WHERE id IS NOT NULL GROUP BY 1, 2
), w AS (
    SELECT id, activity_date, weight_pounds FROM (
        SELECT id, CAST(ts AS DATE) AS activity_date, CAST(weight_pounds AS DOUBLE) AS weight_pounds,
               row_number() OVER (PARTITION BY id, CAST(ts AS DATE)
                                  ORDER BY ts DESC, log_id DESC, weight_pounds DESC) AS rn
        FROM weight_log_info WHERE id IS NOT NULL) WHERE rn = 1
)
SELECT d.id, d.activity_date, d.steps, d.distance_km, d.calories, s.sleep_score, h.avg_heart_rate,
       h.heart_rate_readings, w.weight_pounds
FROM d LEFT JOIN s USING (id, activity_date) LEFT JOIN h USING (id, activity_date)
LEFT JOIN w USING (id, activity_date)
