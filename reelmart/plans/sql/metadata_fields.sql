-- The fields of the metadata payloads in a relation called files.
SELECT * EXCLUDE (doc), doc ->> 'hashed_id' AS hashed_id,
       CASE WHEN json_type(doc, 'id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'id' AS BIGINT) END AS id,
       doc ->> 'name' AS name, doc ->> 'created' AS created,
       struct_pack(name := doc ->> '$.project.name') AS project,
       from_json(doc -> 'assets', '[{"type": "VARCHAR", "url": "VARCHAR"}]') AS assets
FROM files
WHERE feed = 'media_metadata' AND is_snapshot
