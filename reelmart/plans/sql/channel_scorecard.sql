-- Videos, plays, reach, share and lifetime hours per channel.
SELECT channel, count(DISTINCT media_id) AS videos, sum(play_count)::BIGINT AS plays,
       count(DISTINCT visitor_id) AS unique_viewers,
       avg(watched_percent_event) AS avg_percent_viewed,
       sum(total_watch_time) FILTER (nth = 1) AS lifetime_hours
FROM (SELECT f.*, m.channel, row_number() OVER (PARTITION BY f.media_id) AS nth
      FROM ({fact_media_engagement}) f LEFT JOIN ({dim_media}) m ON m.media_id = f.media_id)
GROUP BY channel
