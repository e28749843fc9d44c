WITH minutes AS (
    SELECT id, date_trunc('minute', ts) AS minute, value FROM minute_sleep
    QUALIFY row_number() OVER (PARTITION BY id, date_trunc('minute', ts) ORDER BY ts, value NULLS LAST) = 1),
starts AS (
    SELECT *, coalesce(minute - lag(minute) OVER w > INTERVAL 60 MINUTE, true) AS starts FROM minutes
    WINDOW w AS (PARTITION BY id ORDER BY minute)),
sleeps AS (SELECT *, sum(starts::INT) OVER (PARTITION BY id ORDER BY minute) AS sleep FROM starts),
changes AS (
    SELECT *, (starts OR value IS DISTINCT FROM lag(value) OVER (PARTITION BY id, sleep ORDER BY minute))::INT AS changed
    FROM sleeps),
runs AS (
    SELECT id, sleep, run, any_value(value) AS value, min(minute) AS start, max(minute) AS stop, count(*) AS n
    FROM (SELECT *, sum(changed) OVER (PARTITION BY id, sleep ORDER BY minute) AS run FROM changes) GROUP BY ALL),
spans AS (
    SELECT *, min(CASE WHEN value = 1 THEN start END) OVER w AS fell_asleep, max(CASE WHEN value = 1 THEN stop END) OVER w AS woke
    FROM runs WINDOW w AS (PARTITION BY id, sleep))
SELECT id, min(start) AS first_minute, max(stop) AS last_minute, sum(n)::BIGINT AS minutes,
    coalesce(sum(n) FILTER (value = 1), 0)::BIGINT AS asleep_minutes,
    date_diff('minute', min(start), any_value(fell_asleep)) AS minutes_to_sleep,
    coalesce(max(n) FILTER (value = 1), 0)::BIGINT AS longest_sleep_minutes,
    count(*) FILTER (value = 3 AND start > fell_asleep AND start < woke) AS awakenings
FROM spans GROUP BY id, sleep
