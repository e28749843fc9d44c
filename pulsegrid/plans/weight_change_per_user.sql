-- Per user: logs, first and last weigh-in and the change between them.
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY id ORDER BY ts, log_id, weight_pounds NULLS FIRST,
                weight_kg NULLS FIRST, bmi NULLS FIRST, fat NULLS FIRST, is_manual_report NULLS FIRST) AS rn_first,
           row_number() OVER (PARTITION BY id ORDER BY ts DESC, log_id DESC, weight_pounds DESC NULLS LAST,
                weight_kg DESC NULLS LAST, bmi DESC NULLS LAST, fat DESC NULLS LAST,
                is_manual_report DESC NULLS LAST) AS rn_last,
           count(*) OVER (PARTITION BY id) AS logs
    FROM weight_log_info WHERE id IS NOT NULL
)
SELECT f.id, f.logs, f.ts AS first_ts, l.ts AS last_ts,
       CAST(f.weight_pounds AS DOUBLE) AS first_weight_pounds,
       CAST(l.weight_pounds AS DOUBLE) AS last_weight_pounds,
       CAST(l.weight_pounds AS DOUBLE) - CAST(f.weight_pounds AS DOUBLE) AS total_change_pounds,
       CAST(date_diff('day', CAST(f.ts AS DATE), CAST(l.ts AS DATE)) AS INTEGER) AS days
FROM ranked f JOIN ranked l ON f.id = l.id AND l.rn_last = 1
WHERE f.rn_first = 1
