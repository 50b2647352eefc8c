-- Distinct viewers per video over 1, 7 and 28 days.
WITH days AS ({viewing_days})
SELECT d.media_id, d.date,
       count(DISTINCT visitor_key) FILTER (v.date = d.date) AS viewers_1d,
       count(DISTINCT visitor_key) FILTER (v.date >= d.date - 6) AS viewers_7d,
       count(DISTINCT visitor_key) AS viewers_28d
FROM (SELECT DISTINCT media_id, date FROM days) d
JOIN days v ON v.media_id = d.media_id AND v.date BETWEEN d.date - 27 AND d.date
GROUP BY ALL
