-- Events with the site and the campaign of their embedding page.
WITH parts AS (
    SELECT *, split_part(embed_url, '#', 1) AS before_fragment,
           CASE WHEN lower(embed_url) LIKE 'http://%' THEN embed_url[8:]
                WHEN lower(embed_url) LIKE 'https://%' THEN embed_url[9:] END AS after_scheme
    FROM ({timed_events})
)
SELECT *,
       translate(regexp_split_to_array(after_scheme, '[/:?#]')[1],
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS site,
       CASE WHEN contains(before_fragment, '?')
            THEN list_filter(string_split(before_fragment[strpos(before_fragment, '?') + 1:], '&'),
                             lambda item: starts_with(item, 'utm_source='))[1][12:]
       END AS utm_source
FROM parts
