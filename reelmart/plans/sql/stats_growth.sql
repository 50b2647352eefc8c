-- Plays and hours gained between polling days.
WITH daily AS (
    SELECT file_id AS media_id, stamp::DATE AS date, play_count, hours_watched
    FROM ({keyed_stats})
    WHERE file_id <> '' AND stamp IS NOT NULL AND play_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, stamp::DATE
                               ORDER BY stamp DESC, source_file DESC) = 1
)
SELECT media_id, date, play_count, (date - lag(date) OVER w)::INT AS days_since,
       coalesce(play_count < lag(play_count) OVER w, false) AS is_reset,
       if(is_reset, play_count, play_count - lag(play_count) OVER w) AS plays_gained,
       if(is_reset, hours_watched, hours_watched - lag(hours_watched) OVER w) AS hours_gained
FROM daily
WINDOW w AS (PARTITION BY media_id ORDER BY date)
