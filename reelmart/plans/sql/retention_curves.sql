-- The audience left at each tenth of a channel's videos, as a share of their opening audience.
WITH points AS (
    SELECT file_id, step / 10 AS position, engagement_data[1] AS opening,
           engagement_data[1 + step * (len(engagement_data) - 1) // 10] AS views
    FROM (SELECT *, unnest(range(11)) AS step FROM ({newest_engagement}))
    WHERE file_id <> '' AND len(engagement_data) >= 2 AND engagement_data[1] > 0
)
SELECT project.name AS channel, position, count(*) AS videos, sum(views) / sum(opening) AS retained
FROM points LEFT JOIN ({newest_metadata}) ON hashed_id = file_id
WHERE views IS NOT NULL
GROUP BY ALL
