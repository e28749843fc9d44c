-- Valid daily_calories export lines as typed records.
WITH raw AS (
    SELECT line_id, file_name, line_no, line,
           regexp_replace(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), chr(13) || '$', ''),
                          '^[ \t]+|[ \t]+$', '', 'g') AS c
    FROM export_lines WHERE suffix(file_name, 'daily_calories.csv')
), f AS (
    SELECT *, string_split(c, ',') AS p, len(string_split(c, ',')) AS n FROM raw
    WHERE c <> '' AND c <> 'Id,ActivityDay,Calories'
)
SELECT file_name, line_no,
       try_cast(p[1] AS BIGINT) AS id,
       CAST(try_strptime(p[2], '%m/%d/%Y') AS DATE) AS activity_day,
       CASE WHEN p[3] NOT IN ('', 'NULL') THEN try_cast(p[3] AS INTEGER) END AS calories
FROM f
WHERE n = 3 AND coalesce(regexp_full_match(p[1], '[0-9]+') AND try_cast(p[1] AS BIGINT) IS NOT NULL, false) AND coalesce(regexp_full_match(p[2], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(p[2], '%m/%d/%Y') IS NOT NULL, false) AND coalesce((p[3] IN ('', 'NULL') OR (regexp_full_match(p[3], '-?[0-9]+') AND try_cast(p[3] AS INTEGER) IS NOT NULL)), false)
