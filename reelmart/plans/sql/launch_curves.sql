-- Plays and new viewers per video and week since its creation.
WITH aged AS (
    SELECT media_id, visitor_key, ((date - launch) // 7)::INT AS age_week
    FROM ({timed_events})
    JOIN (SELECT hashed_id, try_cast(regexp_extract(created, '^\d{4}-\d\d-\d\d') AS DATE) AS launch
          FROM ({newest_metadata}) WHERE created NOT LIKE '0000%')
      ON hashed_id = media_id AND launch <= date
),
weekly AS (
    SELECT media_id, age_week, count(*) AS plays,
           count(DISTINCT visitor_key) FILTER (age_week = first_week) AS new_viewers
    FROM (SELECT *, min(age_week) OVER (PARTITION BY media_id, visitor_key) AS first_week FROM aged)
    GROUP BY ALL
)
SELECT *, (sum(plays) OVER w)::BIGINT AS total_plays,
       (sum(new_viewers) OVER w)::BIGINT AS total_viewers
FROM weekly
WINDOW w AS (PARTITION BY media_id ORDER BY age_week)
