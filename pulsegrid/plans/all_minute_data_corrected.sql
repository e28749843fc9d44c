-- One row per (id, clock minute) seen in any feed; per-feed smallest value,
-- earliest sleep reading, exact heart-rate mean.
WITH cal AS (
    SELECT id, date_trunc('minute', activity_minute) AS ts, min(calories) AS calories
    FROM minute_calories WHERE id IS NOT NULL GROUP BY 1, 2
), inten AS (
    SELECT id, date_trunc('minute', activity_minute) AS ts, min(intensity) AS intensity
    FROM minute_intensities WHERE id IS NOT NULL GROUP BY 1, 2
), mets AS (
    SELECT id, date_trunc('minute', activity_minute) AS ts, min(mets) AS mets
    FROM minute_mets WHERE id IS NOT NULL GROUP BY 1, 2
), steps AS (
    SELECT id, date_trunc('minute', activity_minute) AS ts, min(steps) AS num_of_steps
    FROM minute_steps WHERE id IS NOT NULL GROUP BY 1, 2
), sleep AS (
    SELECT id, ts, value AS sleep_score FROM (
        SELECT id, date_trunc('minute', ts) AS ts, value,
               row_number() OVER (PARTITION BY id, date_trunc('minute', ts)
                                  ORDER BY ts, value ASC NULLS LAST) AS rn
        FROM minute_sleep WHERE id IS NOT NULL) WHERE rn = 1
), hr AS (
    SELECT id, date_trunc('minute', ts) AS ts, avg(value) AS heart_rate
    FROM heart_rate_seconds WHERE id IS NOT NULL GROUP BY 1, 2
), keys AS (
    SELECT id, ts FROM cal UNION SELECT id, ts FROM inten UNION SELECT id, ts FROM mets
    UNION SELECT id, ts FROM steps UNION SELECT id, ts FROM sleep UNION SELECT id, ts FROM hr
)
SELECT k.id, k.ts, cal.calories, inten.intensity, mets.mets, sleep.sleep_score,
       steps.num_of_steps, hr.heart_rate
FROM keys k
LEFT JOIN cal USING (id, ts) LEFT JOIN inten USING (id, ts) LEFT JOIN mets USING (id, ts)
LEFT JOIN steps USING (id, ts) LEFT JOIN sleep USING (id, ts) LEFT JOIN hr USING (id, ts)
