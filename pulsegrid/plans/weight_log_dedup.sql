-- Distinct weigh-ins of known users with their number of copies.
SELECT id, ts, weight_kg, weight_pounds, fat, bmi, is_manual_report, log_id, count(*) AS copies
FROM weight_log_info
WHERE id IS NOT NULL
GROUP BY ALL
