-- Exact duplicate rows in each input table.
SELECT 'daily_activity' AS table_name, CAST(sum(c) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS duplicate_rows, max(c) AS max_copies
FROM (SELECT *, count(*) AS c FROM daily_activity GROUP BY ALL)
UNION ALL
SELECT 'minute_calories' AS table_name, CAST(sum(c) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS duplicate_rows, max(c) AS max_copies
FROM (SELECT *, count(*) AS c FROM minute_calories GROUP BY ALL)
UNION ALL
SELECT 'minute_intensities' AS table_name, CAST(sum(c) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS duplicate_rows, max(c) AS max_copies
FROM (SELECT *, count(*) AS c FROM minute_intensities GROUP BY ALL)
UNION ALL
SELECT 'minute_mets' AS table_name, CAST(sum(c) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS duplicate_rows, max(c) AS max_copies
FROM (SELECT *, count(*) AS c FROM minute_mets GROUP BY ALL)
UNION ALL
SELECT 'minute_steps' AS table_name, CAST(sum(c) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS duplicate_rows, max(c) AS max_copies
FROM (SELECT *, count(*) AS c FROM minute_steps GROUP BY ALL)
UNION ALL
SELECT 'minute_sleep' AS table_name, CAST(sum(c) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS duplicate_rows, max(c) AS max_copies
FROM (SELECT *, count(*) AS c FROM minute_sleep GROUP BY ALL)
UNION ALL
SELECT 'heart_rate_seconds' AS table_name, CAST(sum(c) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS duplicate_rows, max(c) AS max_copies
FROM (SELECT *, count(*) AS c FROM heart_rate_seconds GROUP BY ALL)
UNION ALL
SELECT 'weight_log_info' AS table_name, CAST(sum(c) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS duplicate_rows, max(c) AS max_copies
FROM (SELECT *, count(*) AS c FROM weight_log_info GROUP BY ALL)
