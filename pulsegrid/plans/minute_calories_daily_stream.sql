-- Daily calorie totals and minute rows per known user.
SELECT id, CAST(activity_minute AS DATE) AS day, sum(calories) AS calories, count(*) AS minutes
FROM minute_calories WHERE id IS NOT NULL GROUP BY 1, 2
