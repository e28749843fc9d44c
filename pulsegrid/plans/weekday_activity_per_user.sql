-- Per user and weekday: mean steps, active minutes and calories.
SELECT id, CAST(dayofweek(activity_date) + 1 AS INTEGER) AS day_num, dayname(activity_date) AS day_of_week,
       count(*) AS days, avg(total_steps) AS mean_steps,
       avg(CAST(very_active_minutes AS BIGINT) + fairly_active_minutes + lightly_active_minutes) AS mean_active_minutes,
       avg(calories) AS mean_calories
FROM daily_activity WHERE id IS NOT NULL
GROUP BY 1, 2, 3
