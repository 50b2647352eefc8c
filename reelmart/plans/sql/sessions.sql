-- Each visitor's sessions, with their entry and exit video.
SELECT visitor_key AS visitor_id, session_number, min(time) AS session_start,
       max(time) AS session_end, count(*) AS plays, count(DISTINCT media_id) AS videos,
       first(media_id ORDER BY time, media_id) FILTER (media_id IS NOT NULL) AS entry_media,
       last(media_id ORDER BY time, media_id) FILTER (media_id IS NOT NULL) AS exit_media
FROM ({session_events})
GROUP BY visitor_key, session_number
