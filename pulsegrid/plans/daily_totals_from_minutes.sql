-- Daily totals per user from the deduplicated minute feeds.
WITH cal AS (SELECT DISTINCT id, activity_minute, calories FROM minute_calories WHERE id IS NOT NULL),
inten AS (SELECT DISTINCT id, activity_minute, intensity FROM minute_intensities WHERE id IS NOT NULL),
stp AS (SELECT DISTINCT id, activity_minute, steps FROM minute_steps WHERE id IS NOT NULL),
keys AS (
    SELECT id, CAST(activity_minute AS DATE) AS day FROM cal
    UNION SELECT id, CAST(activity_minute AS DATE) FROM inten
    UNION SELECT id, CAST(activity_minute AS DATE) FROM stp
)
SELECT k.id, k.day,
       (SELECT sum(calories) FROM cal WHERE cal.id = k.id AND CAST(cal.activity_minute AS DATE) = k.day) AS calories,
       (SELECT CAST(sum(steps) AS BIGINT) FROM stp WHERE stp.id = k.id AND CAST(stp.activity_minute AS DATE) = k.day) AS steps,
       (SELECT count(DISTINCT activity_minute) FROM inten i WHERE i.id = k.id AND CAST(i.activity_minute AS DATE) = k.day AND intensity = 0) AS sedentary_minutes,
       (SELECT count(DISTINCT activity_minute) FROM inten i WHERE i.id = k.id AND CAST(i.activity_minute AS DATE) = k.day AND intensity = 1) AS lightly_active_minutes,
       (SELECT count(DISTINCT activity_minute) FROM inten i WHERE i.id = k.id AND CAST(i.activity_minute AS DATE) = k.day AND intensity = 2) AS fairly_active_minutes,
       (SELECT count(DISTINCT activity_minute) FROM inten i WHERE i.id = k.id AND CAST(i.activity_minute AS DATE) = k.day AND intensity = 3) AS very_active_minutes
FROM keys k
