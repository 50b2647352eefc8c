-- The steepest fall and the halving point of each video's latest viewing curve.
WITH points AS (
    SELECT file_id AS media_id, len(engagement_data)::INT AS slices, engagement_data[1] AS opening,
           unnest(engagement_data) AS views, unnest(range(len(engagement_data)))::INT AS position
    FROM ({newest_engagement})
    WHERE file_id <> '' AND len(engagement_data) >= 2 AND engagement_data[1] > 0
)
SELECT media_id, slices,
       first(position ORDER BY loss DESC, position) FILTER (loss IS NOT NULL) AS worst_slice,
       max(loss) / opening AS worst_loss_share,
       min(position) FILTER (2 * views::HUGEINT <= opening) AS half_slice
FROM (SELECT *, lag(views) OVER (PARTITION BY media_id ORDER BY position) - views AS loss
      FROM points)
GROUP BY media_id, slices, opening
