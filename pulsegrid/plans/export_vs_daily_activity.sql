-- Daily step and calorie exports beside daily_activity per user and day.
WITH raw_s AS (
    SELECT line_id, file_name, line_no, line,
           regexp_replace(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), chr(13) || '$', ''),
                          '^[ \t]+|[ \t]+$', '', 'g') AS c
    FROM export_lines WHERE suffix(file_name, 'daily_steps.csv')
), f_s AS (
    SELECT *, string_split(c, ',') AS p, len(string_split(c, ',')) AS n FROM raw_s
    WHERE c <> '' AND c <> 'Id,ActivityDay,StepTotal'
),
raw_c AS (
    SELECT line_id, file_name, line_no, line,
           regexp_replace(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), chr(13) || '$', ''),
                          '^[ \t]+|[ \t]+$', '', 'g') AS c
    FROM export_lines WHERE suffix(file_name, 'daily_calories.csv')
), f_c AS (
    SELECT *, string_split(c, ',') AS p, len(string_split(c, ',')) AS n FROM raw_c
    WHERE c <> '' AND c <> 'Id,ActivityDay,Calories'
), s AS (
SELECT try_cast(p[1] AS BIGINT) AS id,
       CAST(try_strptime(p[2], '%m/%d/%Y') AS DATE) AS activity_day,
       CASE WHEN p[3] NOT IN ('', 'NULL') THEN try_cast(p[3] AS INTEGER) END AS step_total
FROM f_s WHERE n = 3 AND coalesce(regexp_full_match(p[1], '[0-9]+') AND try_cast(p[1] AS BIGINT) IS NOT NULL, false) AND coalesce(regexp_full_match(p[2], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(p[2], '%m/%d/%Y') IS NOT NULL, false) AND coalesce((p[3] IN ('', 'NULL') OR (regexp_full_match(p[3], '-?[0-9]+') AND try_cast(p[3] AS INTEGER) IS NOT NULL)), false)
), c AS (
SELECT try_cast(p[1] AS BIGINT) AS id,
       CAST(try_strptime(p[2], '%m/%d/%Y') AS DATE) AS activity_day,
       CASE WHEN p[3] NOT IN ('', 'NULL') THEN try_cast(p[3] AS INTEGER) END AS calories
FROM f_c WHERE n = 3 AND coalesce(regexp_full_match(p[1], '[0-9]+') AND try_cast(p[1] AS BIGINT) IS NOT NULL, false) AND coalesce(regexp_full_match(p[2], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(p[2], '%m/%d/%Y') IS NOT NULL, false) AND coalesce((p[3] IN ('', 'NULL') OR (regexp_full_match(p[3], '-?[0-9]+') AND try_cast(p[3] AS INTEGER) IS NOT NULL)), false)
),
u AS (
    SELECT id, activity_day AS day, step_total AS es, NULL::INTEGER AS ts_, NULL::INTEGER AS ec, NULL::INTEGER AS tc FROM s
    UNION ALL SELECT id, activity_day, NULL, NULL, calories, NULL FROM c
    UNION ALL SELECT id, activity_date, NULL, total_steps, NULL, calories FROM daily_activity
), g AS (
    SELECT id, day, max(es) AS export_steps, max(ts_) AS table_steps, max(ec) AS export_calories,
           max(tc) AS table_calories
    FROM u WHERE id IS NOT NULL GROUP BY id, day
)
SELECT id, day, export_steps, table_steps, export_calories, table_calories,
       coalesce(export_steps = table_steps AND export_calories = table_calories, false) AS matches
FROM g
