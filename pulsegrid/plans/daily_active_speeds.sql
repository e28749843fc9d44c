-- Total active minutes and mean km/h at each activity level per daily row.
SELECT id, activity_date,
       CAST(very_active_minutes AS BIGINT) + CAST(fairly_active_minutes AS BIGINT)
           + CAST(lightly_active_minutes AS BIGINT) AS activity_minutes,
       CASE WHEN very_active_minutes > 0 THEN very_active_distance / very_active_minutes END * 60 AS very_active_kmh,
       CASE WHEN fairly_active_minutes > 0 THEN moderately_active_distance / fairly_active_minutes END * 60
           AS moderately_active_kmh,
       CASE WHEN lightly_active_minutes > 0 THEN light_active_distance / lightly_active_minutes END * 60
           AS lightly_active_kmh
FROM daily_activity
