-- The three requests for each entry of each run's list.
WITH entries AS (
    SELECT run_id, unnest(string_split(media_ids, ',')) AS media_id,
           unnest(range(len(string_split(media_ids, ','))))::INT AS entry_pos
    FROM poll_runs
)
SELECT run_id, entry_pos, 'media_stats' AS feed, media_id,
       '/stats/medias/' || media_id || '.json' AS path
FROM entries
UNION ALL
SELECT run_id, entry_pos, 'media_metadata', media_id, '/medias/' || media_id || '.json'
FROM entries
UNION ALL
SELECT run_id, entry_pos, 'media_engagement', media_id,
       '/stats/medias/' || media_id || '/engagement.json'
FROM entries
