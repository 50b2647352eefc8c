-- The accepted response that lands under each name.
FROM ({judged_responses})
WHERE accepted
QUALIFY row_number() OVER (PARTITION BY feed, source_file
                           ORDER BY fetched_at DESC, run_id DESC) = 1
