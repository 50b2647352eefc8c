-- The accepted engagement responses as typed rows.
WITH files AS (FROM ({judged_responses}) WHERE accepted)
SELECT run_id, media_id, fetched_at, source_file, engagement, engagement_data
FROM ({engagement_fields})
