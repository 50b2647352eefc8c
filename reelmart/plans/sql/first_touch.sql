-- Visitors, their plays and their returns, by the site and campaign of their first viewing.
WITH firsts AS (
    SELECT site, utm_source, count(*) OVER visitor AS plays,
           max(time) OVER visitor >= time + INTERVAL 24 HOURS AS came_back
    FROM ({placed_events})
    WHERE visitor_key IS NOT NULL AND time IS NOT NULL
    WINDOW visitor AS (PARTITION BY visitor_key)
    QUALIFY row_number() OVER (PARTITION BY visitor_key ORDER BY time, embed_url NULLS FIRST) = 1
)
SELECT site, utm_source, count(*) AS visitors, sum(plays)::BIGINT AS plays,
       count(*) FILTER (came_back) AS returning_visitors,
       returning_visitors / visitors AS return_rate
FROM firsts
GROUP BY site, utm_source
