-- One typed row per statistics file.
WITH files AS ({located_files}), named AS ({stats_fields})
SELECT source_file, file_id AS media_id, stamp AS fetched_at, load_count, play_count, play_rate,
       hours_watched, engagement, visitors
FROM ({file_keys})
