-- Least-squares line of daily weight change against daily steps.
SELECT count(*) AS n,
       CASE WHEN regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN regr_sxx(y, x) > 0 THEN regr_r2(y, x) END AS r2
FROM (SELECT daily_weight_loss_lbs AS y, daily_steps AS x FROM {activity_between_weigh_ins_corrected})
WHERE x IS NOT NULL AND y IS NOT NULL
