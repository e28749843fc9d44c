-- Minutes per user and day by share of the maximum heart rate (220 less the age).
WITH born AS (
    SELECT id, birth_date FROM user_profiles WHERE birth_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, birth_date DESC) = 1
), minutes AS (
    SELECT id, CAST(ts AS DATE) AS day, sum(value) AS total, count(value) AS n
    FROM heart_rate_seconds GROUP BY id, day, date_trunc('minute', ts) HAVING count(value) > 0
), shares AS (
    -- date_sub counts full years; 29 February's birthday is 1 March in common years.
    SELECT m.id, m.day, CASE WHEN m.day >= b.birth_date THEN
        total * 100 - n * 50 * (220 - date_sub('year', b.birth_date, m.day)) END AS above_50,
        total * 100 - n * 70 * (220 - date_sub('year', b.birth_date, m.day)) AS above_70,
        total * 100 - n * 85 * (220 - date_sub('year', b.birth_date, m.day)) AS above_85
    FROM minutes m LEFT JOIN born b ON m.id = b.id
)
SELECT id, day, count(*) AS minutes,
    CASE WHEN count(above_50) > 0 THEN count(*) FILTER (above_50 < 0) END AS resting_minutes,
    CASE WHEN count(above_50) > 0 THEN count(*) FILTER (above_50 >= 0 AND above_70 < 0) END AS fat_burn_minutes,
    CASE WHEN count(above_50) > 0 THEN count(*) FILTER (above_70 >= 0 AND above_85 < 0) END AS cardio_minutes,
    CASE WHEN count(above_50) > 0 THEN count(*) FILTER (above_85 >= 0) END AS peak_minutes
FROM shares GROUP BY id, day
