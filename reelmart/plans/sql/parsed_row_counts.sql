-- The number of typed rows that the raw files of each feed give.
WITH files AS ({located_files})
SELECT 'view_events' AS table_name, count(*) AS rows FROM ({event_fields})
UNION ALL
SELECT 'media_stats', count(*) FROM ({stats_fields})
UNION ALL
SELECT 'media_metadata', count(*) FROM ({metadata_fields})
UNION ALL
SELECT 'media_engagement', count(*) FROM ({engagement_fields})
