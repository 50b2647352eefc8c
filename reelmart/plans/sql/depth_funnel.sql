-- How far each video's viewers got.
SELECT media_id, count(*) AS viewers, count(*) FILTER (depth >= 0.25) AS reached_25,
       count(*) FILTER (depth >= 0.5) AS reached_50, count(*) FILTER (depth >= 0.75) AS reached_75,
       count(*) FILTER (depth >= 1) AS completed, completed / viewers AS completion_rate,
       median(depth) AS median_depth
FROM (SELECT media_id, visitor_key, max(percent_viewed) AS depth
      FROM view_events WHERE media_id IS NOT NULL AND visitor_key IS NOT NULL GROUP BY ALL)
GROUP BY media_id
