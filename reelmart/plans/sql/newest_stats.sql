-- The statistics snapshot with the greatest name per file id.
FROM ({keyed_stats})
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY source_file DESC) = 1
