-- The daily fact over the newest copy of each event.
WITH newest AS ({deduplicated_events})
FROM (WITH view_events AS (FROM newest) FROM ({fact_media_engagement}))
