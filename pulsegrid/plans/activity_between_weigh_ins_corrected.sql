-- Activity per day of each weigh-in interval, which ends before the weigh-in's day.
WITH logs AS (
    SELECT row_number() OVER () AS n, *, nullif(interval_days, 0) AS days
    FROM {weigh_in_intervals} WHERE number_of_logs > 2
), daily AS (
    SELECT n, sum(calories) AS calories, sum(total_steps) AS steps, sum(total_distance) AS distance,
           sum(very_active_minutes) + sum(fairly_active_minutes) + sum(lightly_active_minutes) AS active
    FROM logs JOIN daily_activity AS activity
      ON activity.id = logs.id AND activity_date >= previous_weigh_in AND activity_date < weigh_in
    GROUP BY n
), means AS (
    SELECT n, avg(intensity) FILTER (intensity > 0) AS intensity, avg(mets) AS mets, avg(heart_rate) AS heart_rate
    FROM logs JOIN {all_minute_data_corrected} AS minutes
      ON minutes.id = logs.id AND minutes.ts >= previous_weigh_in AND minutes.ts < weigh_in
    GROUP BY n
)
SELECT id, weigh_in AS date, weight_loss_pounds / days AS daily_weight_loss_lbs, calories / days AS daily_calories,
       steps / days AS daily_steps, distance / days AS daily_distance, active / days AS daily_activity_minutes,
       intensity AS avg_daily_intensity, mets AS avg_daily_mets, heart_rate AS avg_daily_heart_rate
FROM logs LEFT JOIN daily USING (n) LEFT JOIN means USING (n)
