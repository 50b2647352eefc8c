-- Views and hours watched per video and date.
WITH views AS (
    FROM ({timed_events})
    QUALIFY event_key IS NULL
         OR row_number() OVER (PARTITION BY media_id, date, event_key
                               ORDER BY percent_viewed DESC NULLS LAST) = 1
),
durations AS (
    SELECT hashed_id, arg_max(duration, source_file) AS duration
    FROM media_metadata WHERE duration > 0 GROUP BY hashed_id
)
SELECT media_id, date, count(*) AS views,
       sum(least(greatest(percent_viewed, 0), 1) * duration)
           FILTER (percent_viewed IS NOT NULL) / 3600 AS hours_watched
FROM views LEFT JOIN durations ON hashed_id = media_id
GROUP BY media_id, date
