-- Every pair of videos with a viewer in common.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY media_id) AS viewers
    FROM (SELECT DISTINCT media_id, visitor_key FROM view_events
          WHERE media_id IS NOT NULL AND visitor_key IS NOT NULL)
)
SELECT a.media_id AS media_a, b.media_id AS media_b, count(*) AS shared_viewers,
       a.viewers AS viewers_a, b.viewers AS viewers_b,
       count(*) / (a.viewers + b.viewers - count(*)) AS jaccard
FROM members a JOIN members b ON a.visitor_key = b.visitor_key AND a.media_id < b.media_id
GROUP BY a.media_id, b.media_id, a.viewers, b.viewers
