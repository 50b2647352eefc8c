-- Events with the date written in received_at, and its instant on the UTC clock.
WITH parts AS (
    SELECT *,
           regexp_extract(
               received_at,
               '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:[.,]\d+)?)?'
                   || '(?:Z|([+-])(\d\d):?(\d\d)?)?)?$',
               ['day', 'minute', 'second', 'sign', 'hours', 'minutes']) AS p
    FROM view_events
)
SELECT * EXCLUDE (p),
       CASE WHEN received_at NOT LIKE '0000%'
            THEN try_cast(regexp_extract(received_at, '^\d{4}-\d\d-\d\d') AS DATE) END AS date,
       CASE WHEN received_at NOT LIKE '0000%' AND p.minute < '24'
            THEN try_cast(p.day || ' ' || coalesce(nullif(p.minute, ''), '00:00')
                          || coalesce(nullif(replace(p.second, ',', '.'), ''), ':00') AS TIMESTAMP)
                 - to_minutes(if(p.sign = '-', -1, 1)
                              * (coalesce(try_cast(p.hours AS INT), 0) * 60
                                 + coalesce(try_cast(p.minutes AS INT), 0))) END AS time
FROM parts
