-- The first 100 events of each run, for the greatest run of each batch name.
WITH names AS (
    SELECT run_id, strftime(max(fetched_at), 'all_events_%Y-%m-%dT%H-%M-%S.json') AS source_file
    FROM ({judged_pages})
    GROUP BY run_id
)
FROM ({fetched_events}) JOIN names USING (run_id)
WHERE seq <= 100
QUALIFY run_id = max(run_id) OVER (PARTITION BY source_file)
