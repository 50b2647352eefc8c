-- Plays, reach and share for every subset of channel, country and month.
SELECT grouping(channel, country, month)::INT AS level, channel, country, month,
       sum(play_count)::BIGINT AS plays, count(DISTINCT visitor_id) AS unique_viewers,
       avg(watched_percent_event) AS avg_percent_viewed
FROM (SELECT f.*, m.channel, v.country, date_trunc('month', f.date)::DATE AS month
      FROM ({daily_plays}) f
      LEFT JOIN ({dim_media}) m ON m.media_id = f.media_id
      LEFT JOIN ({dim_visitor}) v ON v.visitor_id = f.visitor_id)
GROUP BY CUBE (channel, country, month)
HAVING count(*) > 0
