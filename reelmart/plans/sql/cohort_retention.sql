-- Active members of each weekly cohort in each later week.
WITH visits AS (
    SELECT visitor_key, date,
           date_trunc('week', min(date) OVER (PARTITION BY visitor_key))::DATE AS cohort_week
    FROM ({timed_events})
    WHERE visitor_key IS NOT NULL AND date IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT visitor_key) AS cohort_size FROM visits GROUP BY ALL)
SELECT cohort_week, ((date - cohort_week) // 7)::INT AS week_number,
       count(DISTINCT visitor_key) AS active_visitors, cohort_size,
       active_visitors / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_number, cohort_size
