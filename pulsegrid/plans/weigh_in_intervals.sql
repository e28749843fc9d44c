-- Each weigh-in as an interval from the previous weigh-in's day to its own.
WITH seq AS (
    SELECT id, log_id, ts, CAST(ts AS DATE) AS weigh_in,
           CAST(lag(ts) OVER w AS DATE) AS previous_weigh_in,
           CAST(weight_pounds AS DOUBLE) - lag(CAST(weight_pounds AS DOUBLE)) OVER w AS weight_loss_pounds,
           count(*) OVER (PARTITION BY id) AS number_of_logs
    FROM weight_log_info
    WHERE id IS NOT NULL
    WINDOW w AS (PARTITION BY id ORDER BY ts, log_id, weight_pounds NULLS FIRST, weight_kg NULLS FIRST,
                                          bmi NULLS FIRST, fat NULLS FIRST, is_manual_report NULLS FIRST)
)
SELECT id, log_id, ts, weigh_in, previous_weigh_in,
       CAST(date_diff('day', previous_weigh_in, weigh_in) AS INTEGER) AS interval_days,
       weight_loss_pounds, number_of_logs
FROM seq
