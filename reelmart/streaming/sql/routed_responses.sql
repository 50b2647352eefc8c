-- Each distinct response with where it goes.
SELECT run_id, feed, media_id, fetched_at,
       CASE WHEN accepted THEN 'landed' WHEN status = 200 THEN 'bad_body'
            ELSE 'bad_status' END AS outcome,
       CASE WHEN accepted THEN source_file END AS source_file, body
FROM ({judged_responses})
