-- Least-squares line of daily distance against the daily sleep value.
WITH t AS (
    WITH ds AS (
        SELECT id, CAST(ts AS DATE) AS day, avg(CAST(value AS DOUBLE)) AS sleep_score
        FROM minute_sleep WHERE value IS NOT NULL GROUP BY 1, 2
    )
    SELECT da.activity_date AS date, da.total_distance AS distance_km,
           CAST(da.very_active_minutes AS BIGINT) + CAST(da.fairly_active_minutes AS BIGINT)
               + CAST(da.lightly_active_minutes AS BIGINT) AS activity_minutes,
           da.total_steps AS steps, da.calories, ds.sleep_score,
           CASE WHEN da.very_active_minutes > 0 THEN da.very_active_distance / da.very_active_minutes END * 60
               AS very_active_kmh,
           CASE WHEN da.fairly_active_minutes > 0 THEN da.moderately_active_distance / da.fairly_active_minutes END * 60
               AS moderately_active_kmh,
           CASE WHEN da.lightly_active_minutes > 0 THEN da.light_active_distance / da.lightly_active_minutes END * 60
               AS lightly_active_kmh
    FROM daily_activity da JOIN ds ON ds.id = da.id AND ds.day = da.activity_date
)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND regr_sxx(distance_km, sleep_score) > 0 THEN regr_slope(distance_km, sleep_score) END AS slope,
       CASE WHEN count(*) >= 2 AND regr_sxx(distance_km, sleep_score) > 0 THEN regr_intercept(distance_km, sleep_score) END AS intercept,
       CASE WHEN count(*) >= 2 AND regr_sxx(distance_km, sleep_score) > 0 THEN regr_r2(distance_km, sleep_score) END AS r2
FROM t WHERE distance_km IS NOT NULL AND sleep_score IS NOT NULL
