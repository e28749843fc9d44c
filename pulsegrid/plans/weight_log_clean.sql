-- Split weigh-ins with the time of day cleared for manual entries.
WITH enriched AS (
    SELECT id, ts, weight_pounds, bmi, is_manual_report,
           CAST(CASE WHEN id IS NOT NULL THEN count(*) OVER (PARTITION BY id) END AS SMALLINT) AS number_of_logs,
           CASE WHEN id IS NOT NULL THEN
               CAST(weight_pounds AS DOUBLE) - lag(CAST(weight_pounds AS DOUBLE)) OVER (
                   PARTITION BY id ORDER BY ts, log_id, weight_pounds NULLS FIRST, weight_kg NULLS FIRST,
                                            bmi NULLS FIRST, fat NULLS FIRST, is_manual_report NULLS FIRST)
           END AS weight_loss_pounds
    FROM weight_log_info
)
SELECT id, CAST(CAST(ts AS DATE) AS TIMESTAMP) AS ts, weight_pounds, bmi, is_manual_report,
       number_of_logs, weight_loss_pounds, CASE WHEN is_manual_report THEN NULL ELSE strftime(ts, '%H:%M:%S') END AS time_of_day
FROM enriched
