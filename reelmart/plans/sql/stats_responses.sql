-- The accepted statistics responses as typed rows.
WITH files AS (FROM ({judged_responses}) WHERE accepted)
SELECT run_id, media_id, fetched_at, source_file, load_count, play_count, play_rate, hours_watched,
       engagement, visitors
FROM ({stats_fields})
