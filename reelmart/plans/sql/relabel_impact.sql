-- Plays in the seven days before and after each change of a video's title or channel.
SELECT h.media_id, version, title, channel, valid_from::DATE AS changed_on,
       count(*) FILTER (date - valid_from::DATE BETWEEN -7 AND -1) AS plays_before,
       count(*) FILTER (date - valid_from::DATE BETWEEN 1 AND 7) AS plays_after,
       plays_after / nullif(plays_before, 0) AS lift
FROM ({media_history}) h
LEFT JOIN ({timed_events}) e ON e.media_id = h.media_id
WHERE version > 1
GROUP BY h.media_id, version, title, channel, valid_from
