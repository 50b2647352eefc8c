-- The fields of the engagement payloads in a relation called files.
SELECT * EXCLUDE (doc),
       CASE WHEN json_type(doc, 'engagement') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(doc ->> 'engagement' AS DOUBLE) END AS engagement,
       CASE WHEN json_type(doc, 'engagement_data') = 'ARRAY'
            THEN json_array_length(doc, 'engagement_data')::INT END AS slices,
       CASE WHEN len(list_filter(json_type(doc, '$.engagement_data[*]'),
                                 lambda kind: kind NOT IN ('BIGINT', 'UBIGINT', 'NULL'))) = 0
            THEN from_json(doc -> 'engagement_data', '["BIGINT"]') END AS engagement_data
FROM files
WHERE feed = 'media_engagement' AND is_snapshot
