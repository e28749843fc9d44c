-- Hourly calories, steps, mean intensity and mean heart rate per user.
WITH cal AS (SELECT DISTINCT id, activity_minute, calories FROM minute_calories WHERE id IS NOT NULL),
inten AS (SELECT DISTINCT id, activity_minute, intensity FROM minute_intensities WHERE id IS NOT NULL),
stp AS (SELECT DISTINCT id, activity_minute, steps FROM minute_steps WHERE id IS NOT NULL),
c AS (SELECT id, date_trunc('hour', activity_minute) AS hour, sum(calories) AS calories FROM cal GROUP BY 1, 2),
i AS (SELECT id, date_trunc('hour', activity_minute) AS hour, avg(intensity) AS avg_intensity FROM inten GROUP BY 1, 2),
s AS (SELECT id, date_trunc('hour', activity_minute) AS hour, CAST(sum(steps) AS BIGINT) AS steps FROM stp GROUP BY 1, 2),
h AS (SELECT id, date_trunc('hour', ts) AS hour, avg(value) AS avg_heart_rate FROM heart_rate_seconds
      WHERE id IS NOT NULL GROUP BY 1, 2),
keys AS (SELECT id, hour FROM c UNION SELECT id, hour FROM i UNION SELECT id, hour FROM s
         UNION SELECT id, hour FROM h)
SELECT keys.id, keys.hour, c.calories, s.steps, i.avg_intensity, h.avg_heart_rate
FROM keys LEFT JOIN c USING (id, hour) LEFT JOIN s USING (id, hour) LEFT JOIN i USING (id, hour)
LEFT JOIN h USING (id, hour)
