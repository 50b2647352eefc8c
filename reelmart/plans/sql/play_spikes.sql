-- The days with plays more than three standard deviations above the 14 days before.
WITH daily AS (
    SELECT media_id, date, count(*) AS plays, min(date) OVER (PARTITION BY media_id) AS first_date
    FROM ({timed_events})
    WHERE media_id IS NOT NULL AND date IS NOT NULL
    GROUP BY media_id, date
),
baselines AS (
    SELECT d.media_id, d.date, d.plays, coalesce(b.plays, 0) AS earlier
    FROM (SELECT *, date - unnest(range(1, 15))::INT AS baseline_date
          FROM daily WHERE plays >= 10 AND date >= first_date + 14) d
    LEFT JOIN daily b ON b.media_id = d.media_id AND b.date = d.baseline_date
)
SELECT media_id, date, plays, avg(earlier) AS baseline_mean, stddev_pop(earlier) AS baseline_stddev
FROM baselines
GROUP BY media_id, date, plays
HAVING 14 * plays > sum(earlier)
   AND (14 * plays - sum(earlier)) * (14 * plays - sum(earlier))
       > 9 * (14 * sum(earlier * earlier) - sum(earlier) * sum(earlier))
