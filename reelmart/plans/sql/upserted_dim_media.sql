-- The media dimension over stored and captured snapshots, compared with that over stored ones.
WITH files AS ({winning_responses}), first_load AS ({dim_media}),
all_metadata AS (
    FROM media_metadata
    UNION ALL BY NAME
    FROM ({metadata_fields}) ANTI JOIN media_metadata USING (source_file)
),
all_stats AS (
    FROM media_stats
    UNION ALL BY NAME
    FROM ({stats_fields}) ANTI JOIN media_stats USING (source_file)
),
second_load AS (
    WITH media_metadata AS (FROM all_metadata), media_stats AS (FROM all_stats)
    FROM ({dim_media})
)
SELECT later.*,
       CASE WHEN earlier.media_id IS NULL THEN 'inserted'
            WHEN earlier IS NOT DISTINCT FROM later THEN 'kept' ELSE 'updated' END AS change
FROM second_load later
LEFT JOIN first_load earlier ON earlier.media_id = later.media_id
