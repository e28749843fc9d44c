-- Daily activity beside the first-to-last sleep span of the merged minutes.
SELECT activity_date AS date, total_distance AS distance_km,
       very_active_minutes::BIGINT + fairly_active_minutes + lightly_active_minutes AS activity_minutes,
       total_steps AS steps, calories, sleep_span_minutes,
       60 * very_active_distance / nullif(greatest(very_active_minutes, 0), 0) AS very_active_kmh,
       60 * moderately_active_distance / nullif(greatest(fairly_active_minutes, 0), 0) AS moderately_active_kmh,
       60 * light_active_distance / nullif(greatest(lightly_active_minutes, 0), 0) AS lightly_active_kmh
FROM {daily_sleep_span} AS span JOIN daily_activity AS activity
  ON activity.id = span.id AND activity_date = day
