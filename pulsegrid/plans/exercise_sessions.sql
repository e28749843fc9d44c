-- Runs of active minutes at most 5 minutes apart, joined back to all minutes they span.
WITH minutes AS MATERIALIZED (
    SELECT * FROM {all_minute_data_corrected}
), active AS (
    SELECT id, ts, intensity, ts - lag(ts) OVER (PARTITION BY id ORDER BY ts) AS pause
    FROM minutes WHERE intensity >= 2
), numbered AS (
    SELECT *, sum(CASE WHEN pause <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END)
        OVER (PARTITION BY id ORDER BY ts) AS session
    FROM active
), sessions AS (
    SELECT id, min(ts) AS start_minute, max(ts) AS end_minute, count(*) AS active_minutes,
        count(*) FILTER (intensity = 3) AS very_active_minutes
    FROM numbered GROUP BY id, session HAVING count(*) >= 10
)
SELECT s.id, start_minute, end_minute, active_minutes, very_active_minutes,
    sum(num_of_steps) AS steps, sum(calories) AS calories,
    avg(heart_rate) AS avg_heart_rate, max(heart_rate) AS peak_heart_rate
FROM sessions s JOIN minutes m ON m.id = s.id AND m.ts BETWEEN start_minute AND end_minute
GROUP BY ALL
