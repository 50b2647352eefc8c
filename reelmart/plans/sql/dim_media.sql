-- The media dimension: the best asset of any snapshot, with the latest statistics.
SELECT a.hashed_id AS media_id, a.name AS title, a.asset.url AS url, a.project.name AS channel,
       a.created AS created_at, try_cast(s.play_count AS INT) AS play_count, s.play_rate,
       s.hours_watched, s.engagement, try_cast(s.visitors AS INT) AS visitors_count,
       try_cast(s.load_count AS INT) AS load_count
FROM ({ranked_assets}) a
JOIN ({newest_stats}) s ON s.file_id = a.hashed_id
QUALIFY row_number() OVER (PARTITION BY a.hashed_id
                           ORDER BY a.asset_rank, a.source_file DESC, a.asset_pos) = 1
