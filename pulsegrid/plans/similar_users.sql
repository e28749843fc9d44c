WITH minutes AS (
    SELECT id, activity_minute, min(steps) AS steps FROM minute_steps WHERE steps IS NOT NULL GROUP BY ALL),
hours AS (
    SELECT id, isodow(activity_minute) * 24 + hour(activity_minute) AS hour, sum(steps)::DOUBLE AS steps FROM minutes GROUP BY ALL),
lengths AS (SELECT id, sqrt(sum(steps * steps)) AS length FROM hours GROUP BY id HAVING sum(steps) > 0),
pairs AS (
    SELECT a.id, b.id AS similar_id, coalesce((
        SELECT sum(x.steps * y.steps) FROM hours x JOIN hours y USING (hour) WHERE x.id = a.id AND y.id = b.id), 0)
        / (a.length * b.length) AS similarity
    FROM lengths a JOIN lengths b ON a.id <> b.id)
SELECT id, similar_id, row_number() OVER (PARTITION BY id ORDER BY round(similarity, 12) DESC, similar_id)::INT AS rank, similarity
FROM pairs QUALIFY rank <= 10
