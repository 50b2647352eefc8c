-- The measures of the statistics payloads in a relation called files.
SELECT * EXCLUDE (doc),
       CASE WHEN json_type(doc, 'load_count') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'load_count' AS BIGINT) END AS load_count,
       CASE WHEN json_type(doc, 'play_count') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'play_count' AS BIGINT) END AS play_count,
       CASE WHEN json_type(doc, 'play_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(doc ->> 'play_rate' AS DOUBLE) END AS play_rate,
       CASE WHEN json_type(doc, 'hours_watched') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(doc ->> 'hours_watched' AS DOUBLE) END AS hours_watched,
       CASE WHEN json_type(doc, 'engagement') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(doc ->> 'engagement' AS DOUBLE) END AS engagement,
       CASE WHEN json_type(doc, 'visitors') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'visitors' AS BIGINT) END AS visitors
FROM files
WHERE feed = 'media_stats' AND is_snapshot
