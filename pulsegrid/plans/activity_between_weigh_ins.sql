-- Activity per day of each weigh-in interval, in whole numbers where the inputs
-- are; the minute means are divided by the interval's days once more.
WITH logs AS (
    SELECT row_number() OVER () AS n, *, nullif(interval_days, 0) AS days
    FROM {weigh_in_intervals} WHERE number_of_logs > 2
), daily AS (
    SELECT n, sum(calories) AS calories, sum(total_steps) AS steps, sum(total_distance) AS distance,
           sum(very_active_minutes) + sum(fairly_active_minutes) + sum(lightly_active_minutes) AS active
    FROM logs JOIN daily_activity AS activity
      ON activity.id = logs.id AND activity_date BETWEEN previous_weigh_in AND weigh_in
    GROUP BY n
), means AS (
    SELECT n, trunc(avg(intensity) FILTER (intensity > 0)) AS intensity, trunc(avg(mets)) AS mets,
           avg(heart_rate) AS heart_rate
    FROM logs JOIN {all_minute_data} AS minutes
      ON minutes.id = logs.id AND minutes.ts BETWEEN previous_weigh_in AND weigh_in
    GROUP BY n
)
SELECT id, weigh_in AS date, weight_loss_pounds / days AS daily_weight_loss_lbs, trunc(calories / days) AS daily_calories,
       trunc(steps / days) AS daily_steps, distance / days AS daily_distance,
       trunc(active / days) AS daily_activity_minutes, trunc(intensity / days) AS avg_daily_intensity,
       trunc(mets / days) AS avg_daily_mets, heart_rate / days AS avg_daily_heart_rate
FROM logs LEFT JOIN daily USING (n) LEFT JOIN means USING (n)
ORDER BY number_of_logs DESC, id, date
