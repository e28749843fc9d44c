-- Sedentary bouts per user and day: runs of consecutive sedentary clock
-- minutes (intensity 0, a minute's smallest reading) inside one day, with the
-- bouts of 30 minutes or more counted apart.
WITH minutes AS (
    SELECT id, date_trunc('minute', activity_minute) AS minute, min(intensity) AS intensity
    FROM minute_intensities
    WHERE id IS NOT NULL AND activity_minute IS NOT NULL
    GROUP BY id, date_trunc('minute', activity_minute)
), per_day AS (
    SELECT id, CAST(minute AS DATE) AS day, count(intensity) AS minutes_with_intensity
    FROM minutes
    GROUP BY id, CAST(minute AS DATE)
), sedentary AS (
    SELECT id, CAST(minute AS DATE) AS day,
           hour(minute) * 60 + minute(minute)
             - row_number() OVER (PARTITION BY id, CAST(minute AS DATE) ORDER BY minute) AS run
    FROM minutes
    WHERE intensity = 0
), bouts AS (
    SELECT id, day, run, count(*) AS length
    FROM sedentary
    GROUP BY id, day, run
), stats AS (
    SELECT id, day,
           sum(length) AS sedentary_minutes,
           count(*) AS sedentary_bouts,
           max(length) AS longest_sedentary_bout,
           count(*) FILTER (WHERE length >= 30) AS long_sedentary_bouts,
           sum(length) FILTER (WHERE length >= 30) AS minutes_in_long_bouts
    FROM bouts
    GROUP BY id, day
)
SELECT p.id, p.day, p.minutes_with_intensity,
       coalesce(s.sedentary_minutes, 0) AS sedentary_minutes,
       coalesce(s.sedentary_bouts, 0) AS sedentary_bouts,
       coalesce(s.longest_sedentary_bout, 0) AS longest_sedentary_bout,
       coalesce(s.long_sedentary_bouts, 0) AS long_sedentary_bouts,
       coalesce(s.minutes_in_long_bouts, 0) AS minutes_in_long_bouts
FROM per_day p
LEFT JOIN stats s ON s.id = p.id AND s.day = p.day
