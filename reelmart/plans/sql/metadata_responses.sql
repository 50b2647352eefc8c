-- The accepted metadata responses as typed rows.
WITH files AS (FROM ({judged_responses}) WHERE accepted)
SELECT run_id, media_id, fetched_at, source_file, hashed_id, id, name, created,
       project.name AS channel, assets
FROM ({metadata_fields})
