-- The daily fact, with each video's latest measures.
SELECT p.media_id, p.visitor_id, p.date, p.play_count, s.play_rate,
       s.hours_watched AS total_watch_time, p.watched_percent_event,
       e.engagement AS watched_percent_media
FROM ({daily_plays}) p
LEFT JOIN ({newest_stats}) s ON s.file_id = p.media_id
LEFT JOIN ({newest_engagement}) e ON e.file_id = p.media_id
