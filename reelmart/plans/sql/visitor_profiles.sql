-- Recency, frequency, favourite video and rank of each visitor.
SELECT visitor_key AS visitor_id, count(*) AS plays, count(DISTINCT date) AS active_days,
       min(date) AS first_date, max(date) AS last_date, count(DISTINCT media_id) AS videos,
       first(media_id ORDER BY media_plays DESC, media_id)
           FILTER (media_id IS NOT NULL) AS favourite_media,
       avg(percent_viewed) AS avg_percent_viewed,
       rank() OVER (ORDER BY count(*) DESC) AS plays_rank
FROM (SELECT *, count(*) OVER (PARTITION BY visitor_key, media_id) AS media_plays
      FROM ({timed_events}) WHERE visitor_key IS NOT NULL)
GROUP BY visitor_key
