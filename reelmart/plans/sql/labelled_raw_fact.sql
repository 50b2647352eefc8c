-- The fact built from raw files, with the labels of both dimensions.
WITH files AS ({located_files}), view_events AS ({event_fields}),
media_metadata AS ({metadata_fields}), media_stats AS ({stats_fields}),
media_engagement AS ({engagement_fields})
SELECT f.*, m.title, m.url, m.channel, v.ip_address, v.country
FROM ({fact_media_engagement}) f
LEFT JOIN ({dim_media}) m ON m.media_id = f.media_id
LEFT JOIN ({dim_visitor}) v ON v.visitor_id = f.visitor_id
