-- Per video, its audience in a warehouse that holds all events.
SELECT f.media_id, sum(f.play_count)::BIGINT AS plays, 0::BIGINT AS missing_plays,
       count(DISTINCT f.visitor_id) AS unique_viewers,
       avg(watched_percent_event) AS avg_percent_viewed, count(DISTINCT country) AS countries,
       any_value(total_watch_time) AS total_watch_time,
       any_value(watched_percent_media) AS watched_percent_media, any_value(title) AS title
FROM ({fact_media_engagement}) f
LEFT JOIN ({dim_visitor}) v ON f.visitor_id = v.visitor_id
LEFT JOIN ({dim_media}) m ON f.media_id = m.media_id
GROUP BY f.media_id
