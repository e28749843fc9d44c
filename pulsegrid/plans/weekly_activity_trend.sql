-- Weekly activity per user and ISO week: a restated day counts once, with its
-- version of the most steps, then active minutes, then calories (NULL lowest);
-- the change is against the user's previous calendar week.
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
), weekly AS (
    SELECT id, CAST(date_trunc('week', day) AS DATE) AS week_start,
           count(*) AS days,
           sum(steps) AS total_steps,
           sum(active_minutes) AS active_minutes,
           sum(calories) AS calories
    FROM ranked
    WHERE rn = 1
    GROUP BY id, CAST(date_trunc('week', day) AS DATE)
)
SELECT w.id, w.week_start,
       isoyear(w.week_start) AS iso_year,
       week(w.week_start) AS iso_week,
       w.days, w.total_steps, w.active_minutes, w.calories,
       w.total_steps - p.total_steps AS steps_change,
       w.active_minutes - p.active_minutes AS active_minutes_change
FROM weekly w
LEFT JOIN weekly p ON p.id = w.id AND p.week_start = w.week_start - INTERVAL 7 DAY
