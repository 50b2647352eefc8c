-- Events fetched, saved and discarded per run, and why its paging stopped.
WITH pages AS ({judged_pages}),
runs AS (
    SELECT run_id, count(*) FILTER (counted) AS good_pages,
           coalesce(sum(elements) FILTER (counted), 0)::BIGINT AS events_fetched
    FROM poll_runs FULL JOIN pages USING (run_id)
    GROUP BY run_id
)
SELECT r.*, least(events_fetched, 100) AS events_saved,
       events_fetched - events_saved AS events_discarded,
       CASE WHEN events_fetched >= 100 THEN 'limit'
            WHEN p.page IS NULL THEN 'missing_page'
            WHEN p.status IS DISTINCT FROM 200 THEN 'failed_page'
            WHEN p.elements = 0 THEN 'empty_page'
            ELSE 'bad_body' END AS stop_reason
FROM runs r
LEFT JOIN pages p ON p.run_id = r.run_id AND p.page = r.good_pages + 1
