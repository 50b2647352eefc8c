-- The distinct combinations of video, visitor and date with none null.
SELECT DISTINCT media_id, visitor_key, date
FROM ({timed_events})
WHERE media_id IS NOT NULL AND visitor_key IS NOT NULL AND date IS NOT NULL
