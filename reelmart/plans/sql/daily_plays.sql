-- Plays and mean share watched per video, visitor and date.
SELECT media_id, visitor_key AS visitor_id, date, count(*) AS play_count,
       avg(percent_viewed) AS watched_percent_event
FROM ({timed_events})
GROUP BY ALL
