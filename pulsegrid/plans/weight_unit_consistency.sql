-- Weigh-ins whose pounds disagree with kilograms times 2.20462262185 by more than 0.05.
SELECT id, ts, log_id, CAST(weight_kg AS DOUBLE) AS weight_kg, CAST(weight_pounds AS DOUBLE) AS weight_pounds,
       CAST(weight_kg AS DOUBLE) * 2.20462262185 AS expected_pounds
FROM weight_log_info
WHERE weight_kg IS NOT NULL AND weight_pounds IS NOT NULL
  AND abs(CAST(weight_pounds AS DOUBLE) - CAST(weight_kg AS DOUBLE) * 2.20462262185) > 0.05
