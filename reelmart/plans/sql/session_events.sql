-- Each timed event of a known visitor, with the number of its session.
SELECT *, (sum(opens) OVER (PARTITION BY visitor_key ORDER BY time))::INT AS session_number
FROM (SELECT *, if(time <= lag(time) OVER (PARTITION BY visitor_key ORDER BY time)
                           + INTERVAL 30 MINUTES, 0, 1) AS opens
      FROM ({timed_events})
      WHERE visitor_key IS NOT NULL AND time IS NOT NULL)
