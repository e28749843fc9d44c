-- Daily summaries beside totals recomputed from the deduplicated minute feeds.
WITH inten AS (SELECT DISTINCT id, activity_minute, intensity FROM minute_intensities WHERE id IS NOT NULL),
stp AS (SELECT DISTINCT id, activity_minute, steps FROM minute_steps WHERE id IS NOT NULL),
cal AS (SELECT DISTINCT id, activity_minute FROM minute_calories WHERE id IS NOT NULL),
keys AS (
    SELECT id, CAST(activity_minute AS DATE) AS day FROM cal
    UNION SELECT id, CAST(activity_minute AS DATE) FROM inten
    UNION SELECT id, CAST(activity_minute AS DATE) FROM stp
), t AS (
    SELECT k.id, k.day,
           (SELECT CAST(sum(steps) AS BIGINT) FROM stp WHERE stp.id = k.id AND CAST(stp.activity_minute AS DATE) = k.day) AS minute_steps,
           (SELECT count(DISTINCT (activity_minute, intensity)) FROM inten i WHERE i.id = k.id
                AND CAST(i.activity_minute AS DATE) = k.day AND intensity IN (1, 2, 3)) AS minute_active_minutes
    FROM keys k
)
SELECT da.id, da.activity_date, da.total_steps AS daily_steps, t.minute_steps,
       da.total_steps - t.minute_steps AS step_gap,
       CAST(da.very_active_minutes AS BIGINT) + da.fairly_active_minutes + da.lightly_active_minutes AS daily_active_minutes,
       t.minute_active_minutes,
       CAST(da.very_active_minutes AS BIGINT) + da.fairly_active_minutes + da.lightly_active_minutes
           - t.minute_active_minutes AS active_gap
FROM daily_activity da LEFT JOIN t ON t.id = da.id AND t.day = da.activity_date
WHERE da.id IS NOT NULL
