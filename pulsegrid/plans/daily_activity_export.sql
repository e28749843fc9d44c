-- daily_activity with its date replaced by a trailing midnight string.
SELECT id, total_steps, total_distance, very_active_distance, moderately_active_distance,
       light_active_distance, very_active_minutes, fairly_active_minutes, lightly_active_minutes, calories,
       strftime(activity_date, '%Y-%m-%d') || ' 00:00:00.000' AS date
FROM daily_activity
