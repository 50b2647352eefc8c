-- Per event file, the events that earlier files hold too, and whether it was full without any.
SELECT source_file, stamp AS polled_at, count(*) AS events,
       count(DISTINCT event_key) FILTER (first_file < source_file) AS known_events,
       events >= 100 AND known_events = 0 AS likely_gap
FROM (SELECT *, min(source_file) OVER (PARTITION BY event_key) AS first_file FROM ({keyed_events}))
GROUP BY source_file, stamp
