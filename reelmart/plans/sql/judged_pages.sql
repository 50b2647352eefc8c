-- Each distinct page, and whether it lies in its run's unbroken series of good pages from 1.
WITH bodies AS (SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at)
                FROM event_pages),
pages AS (SELECT *, coalesce(status = 200 AND elements > 0, false) AS good FROM ({json_shapes}))
SELECT *, 'events' AS feed,
       good AND page >= 1 AND page = (SELECT count(*) FROM pages earlier
                                      WHERE earlier.run_id = pages.run_id AND earlier.good
                                        AND earlier.page BETWEEN 1 AND pages.page) AS counted
FROM pages
