-- How often and how recently each video was polled in each feed, as of 2025-06-02.
WITH stamps AS (
    SELECT file_id AS media_id, feed, stamp,
           epoch(stamp - lag(stamp) OVER (PARTITION BY file_id, feed ORDER BY stamp))::BIGINT AS gap
    FROM (SELECT 'media_metadata' AS feed, file_id, stamp FROM ({keyed_metadata})
          UNION ALL SELECT 'media_stats', file_id, stamp FROM ({keyed_stats})
          UNION ALL SELECT 'media_engagement', file_id, stamp FROM ({keyed_engagement}))
    WHERE file_id <> '' AND stamp IS NOT NULL
)
SELECT media_id, feed, count(stamp) AS snapshots, max(stamp) AS last_stamp,
       max(gap) AS longest_gap_seconds,
       coalesce(max(stamp) < TIMESTAMP '2025-05-26', true) AS is_stale
FROM (SELECT media_id, unnest(['media_metadata', 'media_stats', 'media_engagement']) AS feed
      FROM (SELECT DISTINCT media_id FROM stamps))
LEFT JOIN stamps USING (media_id, feed)
GROUP BY media_id, feed
