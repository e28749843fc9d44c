WITH weeks AS (SELECT DISTINCT id, date_trunc('week', activity_date)::DATE AS week FROM daily_activity WHERE total_steps > 0),
starts AS (SELECT id, week, min(week) OVER (PARTITION BY id) AS start_week FROM weeks),
sizes AS (SELECT start_week, count(DISTINCT id) AS users FROM starts GROUP BY start_week)
SELECT start_week, ((week - start_week) / 7)::INT AS weeks_later, users, count(*) AS active_users, count(*) / users AS share
FROM starts JOIN sizes USING (start_week) GROUP BY start_week, week, users
