-- Mean distances and minutes at three activity levels per day of the week.
SELECT dayname(activity_date) AS day_of_week, CAST(dayofweek(activity_date) + 1 AS INTEGER) AS day_num,
       avg(very_active_distance) AS very_active_distance,
       avg(moderately_active_distance) AS moderately_active_distance,
       avg(light_active_distance) AS lightly_active_distance,
       avg(CAST(very_active_minutes AS DOUBLE)) AS very_active_minutes,
       avg(CAST(fairly_active_minutes AS DOUBLE)) AS moderately_active_minutes,
       avg(CAST(lightly_active_minutes AS DOUBLE)) AS lightly_active_minutes
FROM daily_activity
GROUP BY 1, 2
ORDER BY day_num
