-- The top-level keys and JSON types in the records of each feed.
WITH files AS ({located_files}),
records AS (
    SELECT feed, path, doc AS record FROM files WHERE feed <> 'events' AND is_object
    UNION ALL
    SELECT feed, path, unnest(doc -> '$[*]') FROM files WHERE feed = 'events' AND elements > 0
),
fields AS (
    SELECT feed, path, unnest(json_keys(record)) AS field, unnest(json_type(record, '$.*')) AS kind
    FROM records
)
SELECT feed, field,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       count(*) AS records, min(path) AS first_path, max(path) AS last_path
FROM fields
GROUP BY ALL
