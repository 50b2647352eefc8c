-- Plays, views and share per video, counting the copies of an event as one view.
SELECT media_id, count(*) AS raw_plays, count(*) FILTER (is_view) AS views,
       raw_plays / views AS overcount, count(DISTINCT visitor_key) AS unique_viewers,
       avg(percent_viewed) FILTER (is_view) AS avg_percent_viewed
FROM (SELECT *, event_key IS NULL
                OR row_number() OVER (PARTITION BY media_id, event_key
                                      ORDER BY percent_viewed DESC NULLS LAST) = 1 AS is_view
      FROM view_events)
GROUP BY media_id
