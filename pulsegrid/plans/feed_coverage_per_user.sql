-- Per user: days with data in each feed and the number of weigh-ins.
WITH ids AS (
    SELECT id FROM daily_activity UNION SELECT id FROM minute_calories UNION SELECT id FROM minute_sleep
    UNION SELECT id FROM heart_rate_seconds UNION SELECT id FROM weight_log_info
)
SELECT ids.id,
       coalesce((SELECT count(DISTINCT activity_date) FROM daily_activity t WHERE t.id = ids.id), 0) AS daily_days,
       coalesce((SELECT count(DISTINCT CAST(activity_minute AS DATE)) FROM minute_calories t WHERE t.id = ids.id), 0) AS minute_days,
       coalesce((SELECT count(DISTINCT CAST(ts AS DATE)) FROM minute_sleep t WHERE t.id = ids.id), 0) AS sleep_days,
       coalesce((SELECT count(DISTINCT CAST(ts AS DATE)) FROM heart_rate_seconds t WHERE t.id = ids.id), 0) AS heart_rate_days,
       coalesce((SELECT count(*) FROM weight_log_info t WHERE t.id = ids.id), 0) AS weigh_ins
FROM ids WHERE ids.id IS NOT NULL
