-- What each poll run requested and saved.
SELECT run_id, 3 * len(string_split(media_ids, ',')) AS requested,
       count(*) FILTER (accepted) AS saved, count(*) FILTER (NOT accepted) AS rejected, events_saved
FROM poll_runs
JOIN ({run_event_counts}) USING (run_id)
LEFT JOIN ({judged_responses}) USING (run_id)
GROUP BY ALL
