-- Unique viewers and the mean of the daily mean shares, per video.
SELECT media_id, count(DISTINCT visitor_id) AS unique_viewers,
       avg(watched_percent_event) AS avg_percent_viewed
FROM ({daily_plays})
GROUP BY media_id
