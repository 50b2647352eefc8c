-- One row per metadata file and asset, and one for a file without assets.
WITH files AS ({located_files}), media_metadata AS ({metadata_fields})
SELECT m.source_file, a.asset_pos::INT AS asset_pos, m.hashed_id, m.id, m.name, m.created,
       m.project.name AS channel, a.asset.type AS asset_type, a.asset.url AS asset_url
FROM media_metadata m
LEFT JOIN ({ranked_assets}) a USING (source_file)
