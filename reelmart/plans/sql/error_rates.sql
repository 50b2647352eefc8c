-- Requests per feed and hour, by the kind of answer.
SELECT feed, date_trunc('hour', fetched_at) AS hour, count(*) AS requests,
       count(*) FILTER (status = 200) AS succeeded, count(*) FILTER (status = 429) AS rate_limited,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (status IS NULL) AS timeouts,
       count(*) FILTER (status NOT IN (200, 429) AND status NOT BETWEEN 500 AND 599)
           AS other_errors,
       count(*) FILTER (status IS DISTINCT FROM 200) / count(*) AS error_rate
FROM (SELECT feed, fetched_at, status FROM ({judged_responses})
      UNION ALL
      SELECT feed, fetched_at, status FROM ({judged_pages}))
GROUP BY ALL
