-- The number of rows in each table of the star schema.
SELECT 'dim_media' AS table_name, count(*) AS rows FROM ({dim_media})
UNION ALL
SELECT 'dim_visitor', count(*) FROM ({dim_visitor})
UNION ALL
SELECT 'fact_media_engagement', count(*) FROM ({fact_media_engagement})
