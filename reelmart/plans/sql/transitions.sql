-- Moves from one video to the next within 30 minutes.
WITH steps AS (
    SELECT *, lead(media_id) OVER w AS next_media, lead(time) OVER w AS next_time
    FROM (SELECT DISTINCT visitor_key, time, media_id FROM ({timed_events})
          WHERE visitor_key IS NOT NULL AND time IS NOT NULL AND media_id IS NOT NULL)
    WINDOW w AS (PARTITION BY visitor_key ORDER BY time, media_id)
)
SELECT media_id AS from_media, next_media AS to_media, count(*) AS moves,
       count(DISTINCT visitor_key) AS visitors,
       count(*) / sum(count(*)) OVER (PARTITION BY media_id) AS share
FROM steps
WHERE next_media <> media_id AND next_time <= time + INTERVAL 30 MINUTES
GROUP BY media_id, next_media
