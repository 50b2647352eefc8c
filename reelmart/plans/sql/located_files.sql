-- Raw files with their feed, name and JSON shape.
WITH bodies AS (
    SELECT *, string_split(path, '/')[-1] AS source_file,
           CASE WHEN len(string_split(path, '/')) = 3 AND split_part(path, '/', 1) = 'raw'
                 AND split_part(path, '/', 2)
                     IN ('events', 'media_stats', 'media_metadata', 'media_engagement')
                THEN split_part(path, '/', 2) END AS feed
    FROM raw_files
)
FROM ({json_shapes})
