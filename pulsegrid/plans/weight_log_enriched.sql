-- Weigh-ins with the user's log count and the change since the previous one.
SELECT id, ts, weight_pounds, bmi, is_manual_report,
       CAST(CASE WHEN id IS NOT NULL THEN count(*) OVER (PARTITION BY id) END AS SMALLINT) AS number_of_logs,
       CASE WHEN id IS NOT NULL THEN
           CAST(weight_pounds AS DOUBLE) - lag(CAST(weight_pounds AS DOUBLE)) OVER (
               PARTITION BY id ORDER BY ts, log_id, weight_pounds NULLS FIRST, weight_kg NULLS FIRST,
                                        bmi NULLS FIRST, fat NULLS FIRST, is_manual_report NULLS FIRST)
       END AS weight_loss_pounds
FROM weight_log_info
