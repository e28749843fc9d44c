-- Active rows per intensity level and the level's share of them.
SELECT intensity, count(*) AS minutes, count(*) / sum(count(*)) OVER () AS share
FROM {active_intensities} GROUP BY intensity
