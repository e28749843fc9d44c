-- The saved extract: enriched weigh-ins, weights widened, without the manual flag.
SELECT id, ts, CAST(weight_pounds AS DOUBLE) AS weight_pounds, CAST(bmi AS DOUBLE) AS bmi,
       CAST(CASE WHEN id IS NOT NULL THEN count(*) OVER (PARTITION BY id) END AS INTEGER) AS log_count,
       CASE WHEN id IS NOT NULL THEN
           CAST(weight_pounds AS DOUBLE) - lag(CAST(weight_pounds AS DOUBLE)) OVER (
               PARTITION BY id ORDER BY ts, log_id, weight_pounds NULLS FIRST, weight_kg NULLS FIRST,
                                        bmi NULLS FIRST, fat NULLS FIRST, is_manual_report NULLS FIRST)
       END AS weight_loss_pounds
FROM weight_log_info
