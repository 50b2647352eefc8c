-- Each video's daily viewers by what they had watched before.
WITH days AS ({viewing_days}),
known AS (
    SELECT *,
           EXISTS (FROM days e WHERE e.visitor_key = d.visitor_key AND e.date < d.date) AS anything,
           EXISTS (FROM days e WHERE e.visitor_key = d.visitor_key AND e.date < d.date
                                 AND e.media_id = d.media_id) AS this_video
    FROM days d
)
SELECT media_id, date, count(*) AS viewers, count(*) FILTER (NOT anything) AS first_time_visitors,
       count(*) FILTER (anything AND NOT this_video) AS new_to_media,
       count(*) FILTER (this_video) AS repeat_viewers
FROM known
GROUP BY ALL
