-- User-days with two or more weigh-ins.
SELECT id, CAST(ts AS DATE) AS day, count(*) AS weigh_ins, count(DISTINCT log_id) AS distinct_log_ids,
       count(DISTINCT ts) < count(*) AS tied_timestamps,
       CAST(min(weight_pounds) AS DOUBLE) AS min_pounds, CAST(max(weight_pounds) AS DOUBLE) AS max_pounds
FROM weight_log_info
WHERE id IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 2
