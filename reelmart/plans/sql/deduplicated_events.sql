-- The newest copy of each event, and every row that has no key.
SELECT event_key, source_file, media_id, visitor_key, received_at, percent_viewed,
       if(event_key IS NULL, 1, count(*) OVER (PARTITION BY event_key)) AS copies
FROM view_events
QUALIFY event_key IS NULL
     OR row_number() OVER (PARTITION BY event_key
                           ORDER BY source_file DESC, percent_viewed DESC NULLS LAST,
                                    media_id DESC NULLS LAST, visitor_key DESC NULLS LAST,
                                    received_at DESC NULLS LAST) = 1
