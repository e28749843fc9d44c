-- Per user: mean daily steps, active minutes and calories over the user's
-- days (a restated day counts once, its version of the most steps, then
-- active minutes, then calories, NULL lowest) and the step band of the mean.
WITH rows AS (
    SELECT id, activity_date AS day,
           CAST(total_steps AS BIGINT) AS steps,
           CAST(very_active_minutes AS BIGINT) + CAST(fairly_active_minutes AS BIGINT)
             + CAST(lightly_active_minutes AS BIGINT) AS active_minutes,
           CAST(calories AS BIGINT) AS calories
    FROM daily_activity
    WHERE id IS NOT NULL AND activity_date IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id, day
                                 ORDER BY steps DESC NULLS LAST,
                                          active_minutes DESC NULLS LAST,
                                          calories DESC NULLS LAST) AS rn
    FROM rows
), per_user AS (
    SELECT id, count(*) AS days,
           avg(steps) AS mean_daily_steps,
           avg(active_minutes) AS mean_active_minutes,
           avg(calories) AS mean_calories
    FROM ranked
    WHERE rn = 1
    GROUP BY id
)
SELECT *,
       CASE WHEN mean_daily_steps >= 10000 THEN 'very active'
            WHEN mean_daily_steps >= 7500 THEN 'fairly active'
            WHEN mean_daily_steps >= 5000 THEN 'lightly active'
            WHEN mean_daily_steps >= 0 THEN 'sedentary'
       END AS activity_level
FROM per_user
