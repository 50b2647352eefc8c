-- Visitors connected through addresses that at most 20 visitors use.
WITH RECURSIVE uses AS (
    SELECT DISTINCT visitor_key, ip FROM view_events WHERE visitor_key IS NOT NULL
),
homes AS (FROM uses WHERE ip <> '' QUALIFY count(*) OVER (PARTITION BY ip) <= 20),
reached(visitor_id, other) AS (
    SELECT visitor_key, visitor_key FROM uses
    UNION
    SELECT visitor_id, b.visitor_key
    FROM reached JOIN homes a ON a.visitor_key = other JOIN homes b ON b.ip = a.ip
)
SELECT visitor_id, min(other) AS household_id, count(*) AS household_size
FROM reached
GROUP BY visitor_id
