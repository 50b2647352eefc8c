-- Every landed snapshot, and the keys of all fetched events of each batch name's greatest run.
WITH names AS (
    SELECT run_id, strftime(max(fetched_at), 'all_events_%Y-%m-%dT%H-%M-%S.json') AS source_file
    FROM ({judged_pages})
    GROUP BY run_id
), batches AS (
    SELECT source_file, run_id, list(event_key ORDER BY seq) AS event_keys
    FROM ({fetched_events}) JOIN names USING (run_id)
    GROUP BY source_file, run_id
    QUALIFY run_id = max(run_id) OVER (PARTITION BY source_file)
)
SELECT 'raw/' || feed || '/' || source_file AS path, feed, run_id, body, NULL::VARCHAR[] AS event_keys
FROM ({winning_responses})
WHERE feed IN ('media_stats', 'media_metadata', 'media_engagement')
UNION ALL
SELECT 'raw/events/' || source_file, 'events', run_id, NULL, event_keys FROM batches
