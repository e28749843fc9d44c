-- Every calorie minute with the readings that share its user and minute. Sleep
-- and heart rate are keyed on a 12-hour clock: 00:xx as 12:xx, 13:xx as 01:xx.
WITH sleep AS (
    SELECT id, value AS sleep_score,
           date_trunc('minute', ts) + to_hours(CASE WHEN hour(ts) = 0 THEN 12 WHEN hour(ts) > 12 THEN -12 ELSE 0 END) AS ts
    FROM minute_sleep
), beats AS (
    SELECT id, value,
           date_trunc('minute', ts) + to_hours(CASE WHEN hour(ts) = 0 THEN 12 WHEN hour(ts) > 12 THEN -12 ELSE 0 END) AS ts
    FROM heart_rate_seconds
)
SELECT id, ts, calories, intensity, mets, sleep_score, num_of_steps, heart_rate
FROM (SELECT id, activity_minute AS ts, calories FROM minute_calories WHERE id IS NOT NULL)
LEFT JOIN (SELECT id, ts, trunc(avg(value)) AS heart_rate FROM beats GROUP BY ALL) USING (id, ts)
LEFT JOIN sleep USING (id, ts)
LEFT JOIN (SELECT id, activity_minute AS ts, steps AS num_of_steps FROM minute_steps) USING (id, ts)
LEFT JOIN (SELECT id, activity_minute AS ts, intensity FROM minute_intensities) USING (id, ts)
LEFT JOIN (SELECT id, activity_minute AS ts, mets FROM minute_mets) USING (id, ts)
