-- Plays per channel in hour-long periods that start every 15 minutes.
SELECT channel, period_start, count(*) AS plays, avg(percent_viewed) AS avg_percent_viewed
FROM (SELECT m.project.name AS channel, percent_viewed,
             time_bucket(INTERVAL 15 MINUTES, time) - to_minutes(unnest([0, 15, 30, 45]))
                 AS period_start
      FROM ({keyed_events}) e
      LEFT JOIN ({newest_metadata}) m ON m.hashed_id = e.media_id
      WHERE time IS NOT NULL AND (stamp IS NULL OR stamp <= time + INTERVAL 7 DAYS))
GROUP BY ALL
