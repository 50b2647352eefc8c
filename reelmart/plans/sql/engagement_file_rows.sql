-- One typed row per engagement file, with each video's latest marked.
WITH files AS ({located_files}), named AS ({engagement_fields})
SELECT source_file, file_id AS media_id, engagement, slices,
       source_file = max(source_file) OVER (PARTITION BY file_id) AS is_latest
FROM ({file_keys})
