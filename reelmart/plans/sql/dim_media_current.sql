-- The media dimension over each video's latest metadata snapshot alone.
WITH newest AS ({newest_metadata})
FROM (WITH media_metadata AS (FROM newest) FROM ({dim_media}))
