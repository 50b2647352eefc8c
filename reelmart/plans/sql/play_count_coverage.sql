-- Plays by the API's counter against the events captured in the same period.
WITH periods AS (
    SELECT file_id AS media_id, min(stamp) AS from_stamp, max(stamp) AS to_stamp,
           last(play_count ORDER BY stamp, source_file)
               - first(play_count ORDER BY stamp, source_file) AS api_plays
    FROM ({keyed_stats})
    WHERE file_id <> '' AND stamp IS NOT NULL AND play_count IS NOT NULL
    GROUP BY file_id
    HAVING count(DISTINCT stamp) >= 2
)
SELECT p.media_id, from_stamp, to_stamp, api_plays,
       count(DISTINCT event_key) + count(time) FILTER (event_key IS NULL) AS event_plays,
       CASE WHEN api_plays > 0 THEN event_plays / api_plays END AS coverage
FROM periods p
LEFT JOIN ({timed_events}) e ON e.media_id = p.media_id AND time > from_stamp AND time <= to_stamp
GROUP BY p.media_id, from_stamp, to_stamp, api_plays
