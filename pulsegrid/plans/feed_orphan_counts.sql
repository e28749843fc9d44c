-- Feed readings whose (id, clock minute) has no calorie row.
WITH cal AS (SELECT DISTINCT id, activity_minute AS minute FROM minute_calories WHERE id IS NOT NULL),
feeds AS (
    SELECT 'intensities' AS feed, id, date_trunc('minute', activity_minute) AS minute FROM minute_intensities
    UNION ALL SELECT 'mets', id, date_trunc('minute', activity_minute) FROM minute_mets
    UNION ALL SELECT 'steps', id, date_trunc('minute', activity_minute) FROM minute_steps
    UNION ALL SELECT 'sleep', id, date_trunc('minute', ts) FROM minute_sleep
    UNION ALL SELECT 'heart_rate', id, date_trunc('minute', ts) FROM heart_rate_seconds
), names AS (
    SELECT * FROM (VALUES ('intensities'), ('mets'), ('steps'), ('sleep'), ('heart_rate')) t(feed)
), agg AS (
    SELECT f.feed, count(*) AS total_rows,
           count(*) FILTER (WHERE NOT EXISTS (
               SELECT 1 FROM cal WHERE cal.id = f.id AND cal.minute = f.minute)) AS orphan_rows
    FROM feeds f WHERE f.id IS NOT NULL GROUP BY f.feed
)
SELECT n.feed, coalesce(a.total_rows, 0) AS total_rows, coalesce(a.orphan_rows, 0) AS orphan_rows,
       CASE WHEN coalesce(a.total_rows, 0) > 0 THEN a.orphan_rows / CAST(a.total_rows AS DOUBLE) END
           AS orphan_share
FROM names n LEFT JOIN agg a USING (feed)
