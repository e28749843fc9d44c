-- Failed rows per feed and check.
WITH f AS (
    SELECT 'calories' AS feed, id, activity_minute AS ts, CAST(calories AS DOUBLE) AS v, 0 AS lo, 100 AS hi FROM minute_calories
    UNION ALL SELECT 'intensities', id, activity_minute, intensity, 0, 3 FROM minute_intensities
    UNION ALL SELECT 'mets', id, activity_minute, mets, 0, 300 FROM minute_mets
    UNION ALL SELECT 'steps', id, activity_minute, steps, 0, 300 FROM minute_steps
    UNION ALL SELECT 'sleep', id, ts, value, 1, 3 FROM minute_sleep
    UNION ALL SELECT 'heart_rate', id, ts, value, 30, 220 FROM heart_rate_seconds
), c AS (
    SELECT feed, count(*) FILTER (WHERE id IS NULL) AS null_id, count(*) FILTER (WHERE ts IS NULL) AS null_time,
           count(*) FILTER (WHERE v IS NULL) AS null_value,
           count(*) FILTER (WHERE v IS NOT NULL AND (v < lo OR v > hi)) AS out_of_range
    FROM f GROUP BY feed
)
SELECT feed, 'null_id' AS "check", null_id AS failed_rows FROM c
UNION ALL SELECT feed, 'null_time', null_time FROM c
UNION ALL SELECT feed, 'null_value', null_value FROM c
UNION ALL SELECT feed, 'out_of_range', out_of_range FROM c
