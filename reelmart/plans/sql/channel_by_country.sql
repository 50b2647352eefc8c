-- Plays and viewers by the video's channel and the visitor's country.
SELECT m.channel, v.country, sum(f.play_count)::BIGINT AS plays,
       count(DISTINCT f.visitor_id) AS unique_viewers
FROM ({daily_plays}) f
LEFT JOIN ({dim_media}) m ON m.media_id = f.media_id
LEFT JOIN ({dim_visitor}) v ON v.visitor_id = f.visitor_id
GROUP BY ALL
