WITH readings AS (
    SELECT id, ts, min(value) AS value FROM heart_rate_seconds WHERE value BETWEEN 30 AND 220 GROUP BY id, ts)
SELECT w.id, w.log_id, w.ts, w.weight_pounds, r.ts AS reading_ts, r.value AS heart_rate,
    CAST(floor((epoch_us(w.ts) - epoch_us(r.ts)) / 60000000) AS BIGINT) AS minutes_before
FROM weight_log_info w ASOF LEFT JOIN readings r ON w.id = r.id AND w.ts >= r.ts
