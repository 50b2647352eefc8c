-- Every raw file with its top folder, name and date.
WITH named AS (SELECT *, string_split(path, '/')[-1] AS source_file FROM raw_files)
SELECT path, CASE WHEN path LIKE '%/%/%' THEN split_part(path, '/', 2) END AS feed, source_file,
       stamp::DATE AS file_date, body
FROM ({file_keys})
