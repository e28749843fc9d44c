-- Valid weight_log export lines as typed records.
WITH raw AS (
    SELECT line_id, file_name, line_no, line,
           regexp_replace(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), chr(13) || '$', ''),
                          '^[ \t]+|[ \t]+$', '', 'g') AS c
    FROM export_lines WHERE suffix(file_name, 'weight_log.csv')
), f AS (
    SELECT *, string_split(c, ',') AS p, len(string_split(c, ',')) AS n FROM raw
    WHERE c <> '' AND c <> 'Id,Date,WeightKg,WeightPounds,Fat,BMI,IsManualReport,LogId'
)
SELECT file_name, line_no,
       try_cast(p[1] AS BIGINT) AS id,
       try_strptime(p[2], '%m/%d/%Y %I:%M:%S %p') AS ts,
       CASE WHEN p[3] NOT IN ('', 'NULL') THEN try_cast(p[3] AS FLOAT) END AS weight_kg,
       CASE WHEN p[4] NOT IN ('', 'NULL') THEN try_cast(p[4] AS FLOAT) END AS weight_pounds,
       CASE WHEN p[5] NOT IN ('', 'NULL') THEN try_cast(p[5] AS INTEGER) END AS fat,
       CASE WHEN p[6] NOT IN ('', 'NULL') THEN try_cast(p[6] AS FLOAT) END AS bmi,
       CASE WHEN p[7] NOT IN ('', 'NULL') THEN lower(p[7]) = 'true' END AS is_manual_report,
       try_cast(p[8] AS BIGINT) AS log_id
FROM f
WHERE n = 8 AND coalesce(regexp_full_match(p[1], '[0-9]+') AND try_cast(p[1] AS BIGINT) IS NOT NULL, false) AND coalesce(regexp_full_match(p[2], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)') AND try_strptime(p[2], '%m/%d/%Y %I:%M:%S %p') IS NOT NULL, false) AND coalesce((p[3] IN ('', 'NULL') OR (regexp_full_match(p[3], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))), false) AND coalesce((p[4] IN ('', 'NULL') OR (regexp_full_match(p[4], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))), false) AND coalesce((p[5] IN ('', 'NULL') OR (regexp_full_match(p[5], '-?[0-9]+') AND try_cast(p[5] AS INTEGER) IS NOT NULL)), false) AND coalesce((p[6] IN ('', 'NULL') OR (regexp_full_match(p[6], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))), false) AND coalesce((p[7] IN ('', 'NULL') OR (lower(p[7]) IN ('true', 'false'))), false) AND coalesce(regexp_full_match(p[8], '[0-9]+') AND try_cast(p[8] AS BIGINT) IS NOT NULL, false)
