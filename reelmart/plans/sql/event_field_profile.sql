-- Nulls, blanks, distinct values, lengths and the commonest value of each text field.
WITH fields AS (
    SELECT unnest(['event_key', 'media_id', 'visitor_key', 'received_at', 'ip', 'country',
                   'embed_url']) AS field
),
frequencies AS (
    SELECT field, value, count(*) AS n
    FROM view_events
    UNPIVOT INCLUDE NULLS (value FOR field IN (event_key, media_id, visitor_key, received_at, ip,
                                               country, embed_url))
    GROUP BY ALL
)
SELECT field, coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty_rows,
       count(value) AS distinct_values, max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM fields LEFT JOIN frequencies USING (field)
GROUP BY field
