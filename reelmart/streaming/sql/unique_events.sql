-- Each event once, with the greatest share among copies that arrive in the same batch.
SELECT event_key, media_id, visitor_key, received_at, max(percent_viewed) AS percent_viewed
FROM view_events
GROUP BY ALL
