-- Each visitor's sessions with their plays and greatest share.
SELECT visitor_key AS visitor_id, min(time) AS session_start, max(time) AS session_end,
       count(*) AS plays, max(percent_viewed) AS max_percent_viewed
FROM ({session_events})
GROUP BY visitor_key, session_number
