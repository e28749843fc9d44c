-- User-days with at least two distinct daily_activity rows.
WITH v AS (SELECT *, count(*) AS copies FROM daily_activity WHERE id IS NOT NULL GROUP BY ALL)
SELECT id, activity_date, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions,
       min(total_steps) AS min_steps, max(total_steps) AS max_steps,
       min(calories) AS min_calories, max(calories) AS max_calories
FROM v GROUP BY id, activity_date HAVING count(*) >= 2
