-- The fit leaves out steps first: residuals of heart rate, cosine and sine over the other terms need
-- no matrix, as each regression has one variable less. m: minutes, then one step per removed term.
WITH steps AS (
    SELECT id, date_trunc('minute', activity_minute) AS minute, min(steps) AS steps
    FROM minute_steps WHERE steps IS NOT NULL GROUP BY ALL),
m AS (
    SELECT id, hour(minute) AS hour, heart_rate AS y, CAST(steps AS DOUBLE) AS s,
        cos(2 * pi() * (hour(minute) * 60 + minute(minute)) / 1440) AS c,
        sin(2 * pi() * (hour(minute) * 60 + minute(minute)) / 1440) AS n
    FROM {heart_rate_per_minute_24h} JOIN steps USING (id, minute) WHERE heart_rate IS NOT NULL),
fits AS (
    SELECT id, count(*) AS minutes, avg(y) AS y, avg(s) AS s, avg(c) AS c, avg(n) AS n,
        count(DISTINCT hour) >= 12 AND min(s) < max(s) AS ok,
        regr_slope(y, s) AS ys, regr_slope(c, s) AS cs, regr_slope(n, s) AS ns
    FROM m GROUP BY id),
without_steps AS (
    SELECT m.id, m.y - f.y - ys * (m.s - f.s) AS y, m.c - f.c - cs * (m.s - f.s) AS c, m.n - f.n - ns * (m.s - f.s) AS n
    FROM m JOIN fits f USING (id) WHERE ok),
no_cosine AS (
    SELECT id, sum(y * c) / sum(c * c) AS yc, sum(n * c) / sum(c * c) AS nc FROM without_steps GROUP BY id),
solved AS (
    SELECT id, any_value(yc) AS yc, any_value(nc) AS nc, sum((y - yc * c) * (n - nc * c)) / sum((n - nc * c) ** 2) AS b
    FROM without_steps JOIN no_cosine USING (id) GROUP BY id),
terms AS (
    SELECT f.*, b, yc - b * nc AS a, ys - (yc - b * nc) * cs - b * ns AS k FROM fits f LEFT JOIN solved USING (id))
SELECT id, minutes, y - a * c - b * n - k * s AS level_bpm, sqrt(a * a + b * b) AS swing_bpm,
    CASE WHEN sqrt(a * a + b * b) >= 0.001 THEN (atan2(b, a) * 12 / pi() + 24) % 24 END AS peak_hour,
    100 * k AS bpm_per_100_steps
FROM terms
