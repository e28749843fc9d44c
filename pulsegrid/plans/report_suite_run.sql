-- Row counts of the tables of a reporting run.
SELECT 'all_minute_data' AS table_name, count(*) AS rows FROM {all_minute_data}
UNION ALL
SELECT 'daily_activity_temp' AS table_name, count(*) AS rows FROM {daily_activity_export}
UNION ALL
SELECT 'weight_log_clean' AS table_name, count(*) AS rows FROM {weight_log_clean}
UNION ALL
SELECT 'weight_loss_tracker' AS table_name, count(*) AS rows FROM {weight_loss_tracker}
UNION ALL
SELECT 'activity_by_weekday' AS table_name, count(*) AS rows FROM {activity_by_weekday}
UNION ALL
SELECT 'sleep_score_vs_activity' AS table_name, count(*) AS rows FROM {sleep_score_vs_activity}
UNION ALL
SELECT 'activity_between_weigh_ins' AS table_name, count(*) AS rows FROM {activity_between_weigh_ins}
UNION ALL
SELECT 'active_intensities' AS table_name, count(*) AS rows FROM {active_intensities}
UNION ALL
SELECT 'sleep_span_vs_activity' AS table_name, count(*) AS rows FROM {sleep_span_vs_activity}
