-- One typed row per event in the event files.
WITH files AS ({located_files})
SELECT source_file, event_key, media_id, visitor_key, received_at, percent_viewed, ip, country
FROM ({event_fields})
