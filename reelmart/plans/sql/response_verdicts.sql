-- Each distinct response with its status, and whether it is accepted.
SELECT run_id, feed, media_id, fetched_at, status, accepted FROM ({judged_responses})
