-- Each distinct response with its name, and whether it is accepted.
WITH bodies AS (SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at)
                FROM api_responses)
SELECT *, coalesce(status = 200, false) AND is_snapshot AS accepted,
       media_id || strftime(fetched_at, '_%Y-%m-%dT%H-%M-%S.json') AS source_file
FROM ({json_shapes})
