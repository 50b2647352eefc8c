-- Every event of the pages that count, numbered within its run.
WITH files AS (FROM ({judged_pages}) WHERE counted)
SELECT run_id, page, pos, row_number() OVER (PARTITION BY run_id ORDER BY page, pos) AS seq,
       event_key, media_id, visitor_key, received_at, percent_viewed, ip, country
FROM ({event_fields})
