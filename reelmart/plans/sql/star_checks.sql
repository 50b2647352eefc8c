-- The number of violations of each check on the star schema.
WITH fact AS ({fact_media_engagement}), media AS ({dim_media}), visitors AS ({dim_visitor})
SELECT 'duplicate_media' AS check_name,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT media_id FROM media)) AS violations
FROM media
UNION ALL
SELECT 'duplicate_visitor',
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT visitor_id FROM visitors))
FROM visitors
UNION ALL
SELECT 'duplicate_fact',
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT media_id, visitor_id, date FROM fact))
FROM fact
UNION ALL SELECT 'null_media', count(*) FROM fact WHERE media_id IS NULL
UNION ALL SELECT 'null_visitor', count(*) FROM fact WHERE visitor_id IS NULL
UNION ALL SELECT 'null_date', count(*) FROM fact WHERE date IS NULL
UNION ALL
SELECT 'orphan_media', count(media_id) FROM fact ANTI JOIN media USING (media_id)
UNION ALL
SELECT 'orphan_visitor', count(visitor_id) FROM fact ANTI JOIN visitors USING (visitor_id)
UNION ALL
SELECT 'share_out_of_range', count(*) FROM view_events
WHERE percent_viewed < 0 OR percent_viewed > 1
UNION ALL
SELECT 'play_count_gap',
       abs(coalesce(sum(play_count), 0) - (SELECT count(*) FROM view_events))::BIGINT
FROM fact
