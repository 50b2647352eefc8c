-- The three most widely watched videos per channel and week.
WITH weekly AS (
    SELECT m.project.name AS channel, date_trunc('week', e.date)::DATE AS week, e.media_id,
           m.name AS title, count(DISTINCT e.visitor_key) AS unique_viewers, count(*) AS plays
    FROM ({timed_events}) e
    LEFT JOIN ({newest_metadata}) m ON m.hashed_id = e.media_id
    WHERE e.media_id IS NOT NULL AND e.date IS NOT NULL
    GROUP BY ALL
)
SELECT channel, week,
       (row_number() OVER (PARTITION BY channel, week
                           ORDER BY unique_viewers DESC, plays DESC, media_id))::INT AS rank,
       media_id, title, unique_viewers, plays
FROM weekly
QUALIFY rank <= 3
