-- Valid sleep_day export lines as typed records.
WITH raw AS (
    SELECT line_id, file_name, line_no, line,
           regexp_replace(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), chr(13) || '$', ''),
                          '^[ \t]+|[ \t]+$', '', 'g') AS c
    FROM export_lines WHERE suffix(file_name, 'sleep_day.csv')
), f AS (
    SELECT *, string_split(c, ',') AS p, len(string_split(c, ',')) AS n FROM raw
    WHERE c <> '' AND c <> 'Id,SleepDay,TotalSleepRecords,TotalMinutesAsleep,TotalTimeInBed'
)
SELECT file_name, line_no,
       try_cast(p[1] AS BIGINT) AS id,
       try_strptime(p[2], '%m/%d/%Y %I:%M:%S %p') AS sleep_day,
       CASE WHEN p[3] NOT IN ('', 'NULL') THEN try_cast(p[3] AS INTEGER) END AS total_sleep_records,
       CASE WHEN p[4] NOT IN ('', 'NULL') THEN try_cast(p[4] AS INTEGER) END AS total_minutes_asleep,
       CASE WHEN p[5] NOT IN ('', 'NULL') THEN try_cast(p[5] AS INTEGER) END AS total_time_in_bed
FROM f
WHERE n = 5 AND coalesce(regexp_full_match(p[1], '[0-9]+') AND try_cast(p[1] AS BIGINT) IS NOT NULL, false) AND coalesce(regexp_full_match(p[2], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)') AND try_strptime(p[2], '%m/%d/%Y %I:%M:%S %p') IS NOT NULL, false) AND coalesce((p[3] IN ('', 'NULL') OR (regexp_full_match(p[3], '[0-9]+') AND try_cast(p[3] AS INTEGER) IS NOT NULL)), false) AND coalesce((p[4] IN ('', 'NULL') OR (regexp_full_match(p[4], '[0-9]+') AND try_cast(p[4] AS INTEGER) IS NOT NULL)), false) AND coalesce((p[5] IN ('', 'NULL') OR (regexp_full_match(p[5], '[0-9]+') AND try_cast(p[5] AS INTEGER) IS NOT NULL)), false)
