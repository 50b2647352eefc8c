-- The versions of each video's title and channel.
WITH readings AS (
    SELECT hashed_id AS media_id, stamp, name AS title, project.name AS channel
    FROM ({keyed_metadata})
    WHERE hashed_id IS NOT NULL AND stamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hashed_id, stamp ORDER BY source_file DESC) = 1
),
changes AS (
    FROM readings
    WINDOW w AS (PARTITION BY media_id ORDER BY stamp)
    QUALIFY row_number() OVER w = 1 OR title IS DISTINCT FROM lag(title) OVER w
         OR channel IS DISTINCT FROM lag(channel) OVER w
)
SELECT media_id, (row_number() OVER w)::INT AS version, title, channel, stamp AS valid_from,
       lead(stamp) OVER w AS valid_to, lead(stamp) OVER w IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY media_id ORDER BY stamp)
