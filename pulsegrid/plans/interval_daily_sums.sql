-- Daily activity totals per weigh-in interval, both boundary days included.
WITH intervals AS (
    SELECT row_number() OVER () AS n, * FROM {weigh_in_intervals} WHERE previous_weigh_in IS NOT NULL
), sums AS (
    SELECT n, count(*) AS days_matched, sum(calories) AS calories, sum(total_steps) AS steps,
           sum(total_distance) AS distance,
           sum(very_active_minutes) + sum(fairly_active_minutes) + sum(lightly_active_minutes) AS active_minutes
    FROM intervals JOIN daily_activity AS activity
      ON activity.id = intervals.id AND activity_date BETWEEN previous_weigh_in AND weigh_in
    GROUP BY n
)
SELECT id, log_id, ts, previous_weigh_in, weigh_in, coalesce(days_matched, 0) AS days_matched,
       calories, steps, distance, active_minutes
FROM intervals LEFT JOIN sums USING (n)
