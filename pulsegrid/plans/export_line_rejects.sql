-- Export lines that are neither blank, a header nor a valid record.
WITH raw_daily_calories AS (
    SELECT line_id, file_name, line_no, line,
           regexp_replace(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), chr(13) || '$', ''),
                          '^[ \t]+|[ \t]+$', '', 'g') AS c
    FROM export_lines WHERE suffix(file_name, 'daily_calories.csv')
), f_daily_calories AS (
    SELECT *, string_split(c, ',') AS p, len(string_split(c, ',')) AS n FROM raw_daily_calories
    WHERE c <> '' AND c <> 'Id,ActivityDay,Calories'
),
raw_daily_steps AS (
    SELECT line_id, file_name, line_no, line,
           regexp_replace(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), chr(13) || '$', ''),
                          '^[ \t]+|[ \t]+$', '', 'g') AS c
    FROM export_lines WHERE suffix(file_name, 'daily_steps.csv')
), f_daily_steps AS (
    SELECT *, string_split(c, ',') AS p, len(string_split(c, ',')) AS n FROM raw_daily_steps
    WHERE c <> '' AND c <> 'Id,ActivityDay,StepTotal'
),
raw_sleep_day AS (
    SELECT line_id, file_name, line_no, line,
           regexp_replace(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), chr(13) || '$', ''),
                          '^[ \t]+|[ \t]+$', '', 'g') AS c
    FROM export_lines WHERE suffix(file_name, 'sleep_day.csv')
), f_sleep_day AS (
    SELECT *, string_split(c, ',') AS p, len(string_split(c, ',')) AS n FROM raw_sleep_day
    WHERE c <> '' AND c <> 'Id,SleepDay,TotalSleepRecords,TotalMinutesAsleep,TotalTimeInBed'
),
raw_weight_log AS (
    SELECT line_id, file_name, line_no, line,
           regexp_replace(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), chr(13) || '$', ''),
                          '^[ \t]+|[ \t]+$', '', 'g') AS c
    FROM export_lines WHERE suffix(file_name, 'weight_log.csv')
), f_weight_log AS (
    SELECT *, string_split(c, ',') AS p, len(string_split(c, ',')) AS n FROM raw_weight_log
    WHERE c <> '' AND c <> 'Id,Date,WeightKg,WeightPounds,Fat,BMI,IsManualReport,LogId'
)
SELECT line_id, file_name, line_no, CASE WHEN n <> 3 THEN 'field_count' ELSE 'bad_value' END AS reason,
       CAST(length(line) AS INTEGER) AS chars
FROM f_daily_calories WHERE NOT (n = 3 AND coalesce(regexp_full_match(p[1], '[0-9]+') AND try_cast(p[1] AS BIGINT) IS NOT NULL, false) AND coalesce(regexp_full_match(p[2], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(p[2], '%m/%d/%Y') IS NOT NULL, false) AND coalesce((p[3] IN ('', 'NULL') OR (regexp_full_match(p[3], '-?[0-9]+') AND try_cast(p[3] AS INTEGER) IS NOT NULL)), false))
UNION ALL
SELECT line_id, file_name, line_no, CASE WHEN n <> 3 THEN 'field_count' ELSE 'bad_value' END AS reason,
       CAST(length(line) AS INTEGER) AS chars
FROM f_daily_steps WHERE NOT (n = 3 AND coalesce(regexp_full_match(p[1], '[0-9]+') AND try_cast(p[1] AS BIGINT) IS NOT NULL, false) AND coalesce(regexp_full_match(p[2], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(p[2], '%m/%d/%Y') IS NOT NULL, false) AND coalesce((p[3] IN ('', 'NULL') OR (regexp_full_match(p[3], '-?[0-9]+') AND try_cast(p[3] AS INTEGER) IS NOT NULL)), false))
UNION ALL
SELECT line_id, file_name, line_no, CASE WHEN n <> 5 THEN 'field_count' ELSE 'bad_value' END AS reason,
       CAST(length(line) AS INTEGER) AS chars
FROM f_sleep_day WHERE NOT (n = 5 AND coalesce(regexp_full_match(p[1], '[0-9]+') AND try_cast(p[1] AS BIGINT) IS NOT NULL, false) AND coalesce(regexp_full_match(p[2], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)') AND try_strptime(p[2], '%m/%d/%Y %I:%M:%S %p') IS NOT NULL, false) AND coalesce((p[3] IN ('', 'NULL') OR (regexp_full_match(p[3], '[0-9]+') AND try_cast(p[3] AS INTEGER) IS NOT NULL)), false) AND coalesce((p[4] IN ('', 'NULL') OR (regexp_full_match(p[4], '[0-9]+') AND try_cast(p[4] AS INTEGER) IS NOT NULL)), false) AND coalesce((p[5] IN ('', 'NULL') OR (regexp_full_match(p[5], '[0-9]+') AND try_cast(p[5] AS INTEGER) IS NOT NULL)), false))
UNION ALL
SELECT line_id, file_name, line_no, CASE WHEN n <> 8 THEN 'field_count' ELSE 'bad_value' END AS reason,
       CAST(length(line) AS INTEGER) AS chars
FROM f_weight_log WHERE NOT (n = 8 AND coalesce(regexp_full_match(p[1], '[0-9]+') AND try_cast(p[1] AS BIGINT) IS NOT NULL, false) AND coalesce(regexp_full_match(p[2], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)') AND try_strptime(p[2], '%m/%d/%Y %I:%M:%S %p') IS NOT NULL, false) AND coalesce((p[3] IN ('', 'NULL') OR (regexp_full_match(p[3], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))), false) AND coalesce((p[4] IN ('', 'NULL') OR (regexp_full_match(p[4], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))), false) AND coalesce((p[5] IN ('', 'NULL') OR (regexp_full_match(p[5], '-?[0-9]+') AND try_cast(p[5] AS INTEGER) IS NOT NULL)), false) AND coalesce((p[6] IN ('', 'NULL') OR (regexp_full_match(p[6], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))), false) AND coalesce((p[7] IN ('', 'NULL') OR (lower(p[7]) IN ('true', 'false'))), false) AND coalesce(regexp_full_match(p[8], '[0-9]+') AND try_cast(p[8] AS BIGINT) IS NOT NULL, false))
