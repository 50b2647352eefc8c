-- Each row of a relation called bodies, with its body as JSON and what shape that has.
SELECT *,
       coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
       coalesce(json_type(doc) = 'OBJECT' AND len(json_keys(doc)) > 0, false) AS is_snapshot,
       CASE WHEN json_type(doc) = 'ARRAY'
             AND len(list_filter(json_type(doc, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
            THEN json_array_length(doc)::BIGINT END AS elements
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc FROM bodies)
