-- The events without the keys and addresses of the visitors who have none from 1 May 2025 on.
WITH judged AS (
    SELECT *, visitor_key IS NULL
              OR max(date) OVER (PARTITION BY visitor_key) >= '2025-05-01' AS stays
    FROM ({timed_events})
)
SELECT * EXCLUDE (date, time, stays)
         REPLACE (CASE WHEN stays THEN visitor_key END AS visitor_key,
                  CASE WHEN stays THEN ip END AS ip)
FROM judged
