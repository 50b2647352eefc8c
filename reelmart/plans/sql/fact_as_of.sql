-- The daily fact, with the measures of the last snapshots stamped on or before each date.
WITH plays AS ({daily_plays}),
days AS (SELECT DISTINCT media_id, date FROM plays WHERE media_id <> ''),
stats AS (
    FROM days JOIN ({keyed_stats}) ON file_id = media_id AND stamp::DATE <= date
    QUALIFY row_number() OVER (PARTITION BY media_id, date
                               ORDER BY stamp DESC, source_file DESC) = 1
),
curves AS (
    FROM days JOIN ({keyed_engagement}) ON file_id = media_id AND stamp::DATE <= date
    QUALIFY row_number() OVER (PARTITION BY media_id, date
                               ORDER BY stamp DESC, source_file DESC) = 1
)
SELECT p.media_id, p.visitor_id, p.date, p.play_count, s.play_rate,
       s.hours_watched AS total_watch_time, p.watched_percent_event,
       c.engagement AS watched_percent_media
FROM plays p
LEFT JOIN stats s ON s.media_id = p.media_id AND s.date = p.date
LEFT JOIN curves c ON c.media_id = p.media_id AND c.date = p.date
