-- One row per element of the event arrays in a relation called files.
SELECT * EXCLUDE (event), event ->> 'event_key' AS event_key, event ->> 'media_id' AS media_id,
       event ->> 'visitor_key' AS visitor_key, event ->> 'received_at' AS received_at,
       CASE WHEN json_type(event, 'percent_viewed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(event ->> 'percent_viewed' AS DOUBLE) END AS percent_viewed,
       event ->> 'ip' AS ip, event ->> 'country' AS country
FROM (SELECT * EXCLUDE (doc, body), unnest(doc -> '$[*]') AS event,
             unnest(range(elements))::INT AS pos
      FROM files
      WHERE feed = 'events' AND elements > 0)
