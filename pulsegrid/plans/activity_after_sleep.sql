-- Mean activity on the day after a night (noon to noon), by full hours asleep.
WITH nights AS (
    SELECT id, CAST(ts + INTERVAL 12 HOUR AS DATE) AS day,
        count(DISTINCT date_trunc('minute', ts)) FILTER (value = 1) AS asleep
    FROM minute_sleep WHERE value IS NOT NULL GROUP BY 1, 2
), days AS (
    SELECT id, activity_date AS day, max(total_steps) AS steps, max(calories) AS calories,
        max(very_active_minutes + fairly_active_minutes + lightly_active_minutes) AS active
    FROM daily_activity GROUP BY 1, 2
)
SELECT asleep // 60 AS hours_asleep, count(*) AS nights, avg(steps) AS mean_steps,
    avg(active) AS mean_active_minutes, avg(calories) AS mean_calories
FROM nights JOIN days USING (id, day) GROUP BY 1
