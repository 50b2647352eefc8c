-- The visitor dimension: the first address and the first country of each visitor.
SELECT visitor_key AS visitor_id,
       first(ip ORDER BY time NULLS LAST, ip NULLS FIRST, country NULLS FIRST)
           FILTER (ip IS NOT NULL) AS ip_address,
       first(country ORDER BY time NULLS LAST, ip NULLS FIRST, country NULLS FIRST)
           FILTER (country IS NOT NULL) AS country
FROM ({timed_events})
GROUP BY visitor_key
