-- Each visitor's signs of automated viewing, measured against their limits.
WITH views AS (
    SELECT *, count(*) OVER (PARTITION BY visitor_id, date_trunc('hour', time)) AS in_hour
    FROM (SELECT DISTINCT visitor_key AS visitor_id, event_key, media_id, time
          FROM ({timed_events}) WHERE visitor_key IS NOT NULL)
),
signs AS (
    SELECT visitor_id, count(*) AS views,
           count(media_id) / nullif(count(DISTINCT media_id), 0) AS views_per_video,
           count(time) / nullif(count(DISTINCT time::DATE), 0) AS views_per_day,
           count(DISTINCT date_trunc('hour', time))
               / nullif(count(DISTINCT time::DATE), 0) AS hours_per_day,
           max(in_hour) FILTER (time IS NOT NULL) AS peak_hourly_views,
           greatest(0, views_per_video / 25, views_per_day / 40, hours_per_day / 12,
                    peak_hourly_views / 60) AS strength
    FROM views
    GROUP BY visitor_id
)
SELECT * EXCLUDE (strength), strength / (1 + strength) AS score, strength >= 1 AS is_automated,
       concat_ws(',', if(views_per_video >= 25, 'views_per_video', NULL),
                 if(views_per_day >= 40, 'views_per_day', NULL),
                 if(hours_per_day >= 12, 'hours_per_day', NULL),
                 if(peak_hourly_views >= 60, 'peak_hourly_views', NULL)) AS reasons
FROM signs
