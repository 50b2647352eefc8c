-- The events in the raw zone, with their place in their batch.
SELECT source_file, (seq - 1)::INT AS pos, run_id, event_key, media_id, visitor_key, received_at,
       percent_viewed
FROM ({batched_events})
