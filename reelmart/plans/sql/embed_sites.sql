-- Engagement per embedding site and campaign.
SELECT site, utm_source, count(*) AS plays, count(DISTINCT visitor_key) AS unique_viewers,
       count(DISTINCT media_id) AS videos, avg(percent_viewed) AS avg_percent_viewed
FROM ({placed_events})
GROUP BY site, utm_source
