-- The rows of the three star tables built from raw files, each with the name of its table.
WITH files AS ({located_files}), view_events AS ({event_fields}),
media_metadata AS ({metadata_fields}), media_stats AS ({stats_fields}),
media_engagement AS ({engagement_fields})
SELECT 'fact_media_engagement' AS table_name, * FROM ({fact_media_engagement})
UNION ALL BY NAME
SELECT 'dim_media' AS table_name, * FROM ({dim_media})
UNION ALL BY NAME
SELECT 'dim_visitor' AS table_name, * FROM ({dim_visitor})
