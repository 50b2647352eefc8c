-- Every snapshot with the first reason to keep it, and whether it is archived for lack of one.
WITH snapshots AS (
    SELECT 'media_metadata' AS feed, source_file, hashed_id AS video, stamp FROM ({keyed_metadata})
    UNION ALL SELECT 'media_stats', source_file, file_id, stamp FROM ({keyed_stats})
    UNION ALL SELECT 'media_engagement', source_file, file_id, stamp FROM ({keyed_engagement})
), judged AS (
    SELECT feed, source_file,
           CASE WHEN video IS NOT NULL
                 AND source_file = max(source_file) OVER (PARTITION BY feed, video) THEN 'latest'
                WHEN feed = 'media_metadata'
                 AND source_file IN (SELECT source_file FROM ({preferred_assets})) THEN 'best_asset'
                WHEN stamp IS NULL THEN 'no_stamp'
                WHEN stamp >= '2025-05-19' THEN 'recent'
                ELSE 'superseded' END AS reason
    FROM snapshots
)
SELECT *, reason = 'superseded' AS archived FROM judged
