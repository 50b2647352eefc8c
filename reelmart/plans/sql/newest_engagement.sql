-- The engagement snapshot with the greatest name per file id.
FROM ({keyed_engagement})
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY source_file DESC) = 1
