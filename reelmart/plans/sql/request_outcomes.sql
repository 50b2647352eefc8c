-- What became of each distinct request.
SELECT run_id, media_id, feed, count(fetched_at) AS attempts,
       first(status ORDER BY fetched_at DESC) AS last_status,
       CASE WHEN bool_or(accepted) THEN 'saved' WHEN count(fetched_at) = 0 THEN 'unanswered'
            ELSE 'failed' END AS outcome
FROM (SELECT DISTINCT run_id, media_id, feed FROM ({requests}))
LEFT JOIN ({judged_responses}) USING (run_id, media_id, feed)
GROUP BY run_id, media_id, feed
