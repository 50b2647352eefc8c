-- Distinct viewers and households per video.
SELECT media_id, count(DISTINCT visitor_key) AS viewers, count(DISTINCT household_id) AS households
FROM view_events JOIN ({households}) ON visitor_id = visitor_key
WHERE media_id IS NOT NULL
GROUP BY media_id
