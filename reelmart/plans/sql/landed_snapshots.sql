-- The per-video payloads in the raw zone.
SELECT feed, source_file, media_id, fetched_at, body FROM ({winning_responses})
