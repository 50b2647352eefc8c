-- Files, rows, and new, repeated and late events per polling day.
SELECT stamp::DATE AS poll_date, count(DISTINCT source_file) AS files, count(*) AS landed_rows,
       count(*) FILTER (event_key IS NULL OR copy = 1) AS new_events,
       landed_rows - new_events AS repeat_rows,
       count(*) FILTER (stamp > time + INTERVAL 24 HOURS) AS late_rows
FROM (SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY source_file) AS copy
      FROM ({keyed_events}))
GROUP BY poll_date
