-- Means of the merged minutes per weigh-in interval, midnight to midnight inclusive.
WITH intervals AS (
    SELECT row_number() OVER () AS n, * FROM {weigh_in_intervals} WHERE previous_weigh_in IS NOT NULL
), means AS (
    SELECT n, count(*) AS minutes_matched, trunc(avg(intensity) FILTER (intensity > 0)) AS avg_intensity,
           trunc(avg(mets)) AS avg_mets, avg(heart_rate) AS avg_heart_rate
    FROM intervals JOIN {all_minute_data} AS minutes
      ON minutes.id = intervals.id AND minutes.ts BETWEEN previous_weigh_in AND weigh_in
    GROUP BY n
)
SELECT id, log_id, ts, previous_weigh_in, weigh_in, coalesce(minutes_matched, 0) AS minutes_matched,
       avg_intensity, avg_mets, avg_heart_rate
FROM intervals LEFT JOIN means USING (n)
