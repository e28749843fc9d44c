-- 12-hour minute keys holding both morning and afternoon readings of a day.
SELECT id,
       make_timestamp(year(ts), month(ts), day(ts), ((hour(ts) + 11) % 12) + 1, minute(ts), 0) AS minute,
       count(*) FILTER (WHERE hour(ts) < 12) AS am_readings,
       count(*) FILTER (WHERE hour(ts) >= 12) AS pm_readings,
       CAST(trunc(CAST(sum(value) AS DOUBLE) / nullif(count(value), 0)) AS DOUBLE) AS pooled_mean,
       avg(value) FILTER (WHERE hour(ts) < 12) AS am_mean,
       avg(value) FILTER (WHERE hour(ts) >= 12) AS pm_mean
FROM heart_rate_seconds
WHERE id IS NOT NULL
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE hour(ts) < 12) > 0 AND count(*) FILTER (WHERE hour(ts) >= 12) > 0
