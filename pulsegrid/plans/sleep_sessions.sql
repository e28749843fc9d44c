-- Sleep sessions: one reading per (id, clock minute), the earliest of the
-- minute, a non-NULL value first on equal times, then the smallest value;
-- a session starts at a user's first minute and after every pause of more
-- than 60 minutes.
WITH readings AS (
    SELECT id, date_trunc('minute', ts) AS minute, value,
           row_number() OVER (PARTITION BY id, date_trunc('minute', ts)
                              ORDER BY ts, value ASC NULLS LAST) AS rn
    FROM minute_sleep
    WHERE id IS NOT NULL AND ts IS NOT NULL
), minutes AS (
    SELECT id, minute, value FROM readings WHERE rn = 1
), flagged AS (
    SELECT *,
           CASE WHEN lag(minute) OVER (PARTITION BY id ORDER BY minute) IS NULL
                  OR minute - lag(minute) OVER (PARTITION BY id ORDER BY minute)
                     > INTERVAL 60 MINUTE
                THEN 1 ELSE 0 END AS is_start
    FROM minutes
), numbered AS (
    SELECT *, sum(is_start) OVER (PARTITION BY id ORDER BY minute
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM flagged
)
SELECT id,
       min(minute) AS session_start,
       max(minute) AS session_end,
       count(*) AS minutes,
       count(*) FILTER (WHERE value = 1) AS minutes_asleep,
       count(*) FILTER (WHERE value = 2) AS minutes_restless,
       count(*) FILTER (WHERE value = 3) AS minutes_awake,
       count(*) FILTER (WHERE value IS NULL) AS minutes_unscored
FROM numbered
GROUP BY id, session_no
