-- The best asset of each video over all its snapshots.
SELECT hashed_id AS media_id, asset.url AS url, asset_rank, source_file
FROM ({ranked_assets})
WHERE hashed_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hashed_id
                           ORDER BY asset_rank, source_file DESC, asset_pos) = 1
