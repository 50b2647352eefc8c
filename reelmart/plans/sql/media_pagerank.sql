-- PageRank after 20 iterations over the moves between videos.
WITH RECURSIVE edges AS MATERIALIZED ({transitions}),
videos AS MATERIALIZED (
    SELECT media_id, count(*) OVER () AS n,
           media_id NOT IN (SELECT from_media FROM edges) AS dead_end
    FROM (SELECT DISTINCT media_id FROM view_events WHERE media_id IS NOT NULL)
),
iterations(iteration, media_id, score) AS (
    SELECT 0, media_id, 1 / n FROM videos
    UNION ALL
    SELECT iteration + 1, media_id, sum(amount)
    FROM (SELECT iteration, media_id,
                 (0.15 + 0.85 * sum(if(dead_end, score, 0)) OVER ()) / n AS amount
          FROM iterations JOIN videos USING (media_id)
          UNION ALL
          SELECT iteration, to_media, 0.85 * score * share
          FROM iterations JOIN edges ON from_media = media_id)
    WHERE iteration < 20
    GROUP BY iteration, media_id
)
SELECT media_id, score FROM iterations WHERE iteration = 20
