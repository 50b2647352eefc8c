-- The watched videos that are not in the media dimension, and why.
SELECT media_id,
       CASE WHEN NOT EXISTS (FROM media_metadata WHERE hashed_id = media_id) THEN 'no_metadata'
            WHEN NOT EXISTS (FROM media_metadata WHERE hashed_id = media_id AND len(assets) > 0)
                THEN 'no_assets'
            ELSE 'no_stats' END AS reason,
       plays, unique_viewers
FROM (SELECT media_id, count(*) AS plays, count(DISTINCT visitor_key) AS unique_viewers
      FROM view_events WHERE media_id IS NOT NULL GROUP BY media_id)
ANTI JOIN ({dim_media}) USING (media_id)
