-- Current assets per channel and type, and how often each type is the preferred one.
SELECT project.name AS channel, asset.type AS asset_type, asset_rank, count(*) AS assets,
       count(DISTINCT hashed_id) AS videos, count(*) FILTER (place = 1) AS preferred
FROM (SELECT *, row_number() OVER (PARTITION BY hashed_id ORDER BY asset_rank, asset_pos) AS place
      FROM ({ranked_assets}) SEMI JOIN ({newest_metadata}) USING (source_file))
GROUP BY ALL
