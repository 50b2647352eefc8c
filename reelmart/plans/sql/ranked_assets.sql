-- One row per metadata snapshot and asset, with the asset's position and rank.
SELECT *,
       CASE asset.type WHEN 'Mp4VideoFile' THEN 1 WHEN 'HdMp4VideoFile' THEN 2
                       WHEN 'OriginalFile' THEN 3 ELSE 4 END AS asset_rank
FROM (SELECT *, unnest(assets) AS asset, unnest(range(len(assets))) AS asset_pos
      FROM media_metadata)
