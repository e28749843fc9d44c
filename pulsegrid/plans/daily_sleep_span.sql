-- First and last sleep-scored minute per user and day of the merged minutes.
SELECT id, CAST(ts AS DATE) AS day, min(ts) AS first_ts, max(ts) AS last_ts,
       date_diff('minute', min(ts), max(ts)) AS sleep_span_minutes, count(*) AS scored_rows
FROM {all_minute_data} WHERE sleep_score IS NOT NULL GROUP BY ALL
