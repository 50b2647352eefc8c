-- Statistics with the engagement snapshots of the same video from the following minute.
SELECT s.source_file AS stats_file, e.source_file AS engagement_file, s.file_id AS media_id,
       s.play_count, s.engagement AS stats_engagement, e.engagement AS feed_engagement
FROM ({keyed_stats}) s
LEFT JOIN ({keyed_engagement}) e
       ON e.file_id = s.file_id AND e.stamp BETWEEN s.stamp AND s.stamp + INTERVAL 60 SECONDS
WHERE s.file_id <> '' AND s.stamp IS NOT NULL
