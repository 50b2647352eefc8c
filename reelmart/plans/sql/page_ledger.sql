-- Each distinct page with its place in its run, and the reason if paging stopped at it.
WITH pages AS (SELECT *, if(status = 200, elements, NULL) AS events FROM ({judged_pages}))
SELECT run_id, page, events,
       (sum(coalesce(events, 0)) OVER (PARTITION BY run_id ORDER BY page)
           - coalesce(events, 0))::BIGINT AS events_before,
       counted AS counts,
       CASE WHEN page <> 1 + count(*) FILTER (counted) OVER (PARTITION BY run_id) THEN NULL
            WHEN status IS DISTINCT FROM 200 THEN 'failed_page'
            WHEN events = 0 THEN 'empty_page' ELSE 'bad_body' END AS stop_reason
FROM pages
WHERE page >= 1
