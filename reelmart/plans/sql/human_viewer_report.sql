-- The viewer report over the events of visitors who are not flagged as automated.
WITH human AS (
    FROM view_events
    ANTI JOIN ({automation_scores}) ON visitor_id = visitor_key AND is_automated
)
FROM (WITH view_events AS (FROM human) FROM ({viewer_report}))
