-- Each file id's latest statistics and its number of snapshots.
SELECT file_id AS media_id, source_file, load_count, play_count, play_rate, hours_watched,
       engagement, visitors, count(*) OVER (PARTITION BY file_id) AS snapshots
FROM ({keyed_stats})
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY source_file DESC) = 1
