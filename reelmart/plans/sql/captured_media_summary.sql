-- Plays, reach and share per video, from the captures alone.
WITH files AS ({winning_responses}), view_events AS ({batched_events}),
media_metadata AS ({metadata_fields}), media_stats AS ({stats_fields})
SELECT f.media_id, sum(f.play_count)::BIGINT AS plays,
       count(DISTINCT f.visitor_id) AS unique_viewers,
       avg(f.watched_percent_event) AS avg_percent_viewed, m.title, m.hours_watched
FROM ({daily_plays}) f
LEFT JOIN ({dim_media}) m ON m.media_id = f.media_id
GROUP BY ALL
