-- The metadata snapshot with the greatest name per video.
FROM media_metadata
WHERE hashed_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hashed_id ORDER BY source_file DESC) = 1
