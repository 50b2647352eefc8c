-- The raw files that fail a check, with the first reason that applies.
SELECT path,
       CASE WHEN feed IS NULL THEN 'unknown_feed'
            WHEN NOT json_valid(body) THEN 'invalid_json'
            WHEN if(feed = 'events', elements IS NULL, NOT is_object) THEN 'wrong_shape'
            WHEN if(feed = 'events', elements = 0, NOT is_snapshot) THEN 'empty_payload'
            WHEN NOT regexp_full_match(source_file, if(feed = 'events', 'all_events', '[a-z0-9]+')
                                       || '_\d{4}-\d\d-\d\dT\d\d-\d\d-\d\d\.json') THEN 'bad_name'
       END AS reason,
       strlen(body) AS body_bytes
FROM ({located_files})
WHERE reason IS NOT NULL
