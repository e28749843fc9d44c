-- Truncated integer mean per user and 12-hour minute key.
SELECT id,
       make_timestamp(year(ts), month(ts), day(ts), ((hour(ts) + 11) % 12) + 1, minute(ts), 0) AS minute,
       CAST(trunc(CAST(sum(value) AS DOUBLE) / nullif(count(value), 0)) AS DOUBLE) AS heart_rate,
       count(*) AS readings
FROM heart_rate_seconds
GROUP BY 1, 2
