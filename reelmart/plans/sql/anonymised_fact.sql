-- The daily fact of the anonymised events, with each visitor's address and country.
WITH anonymised AS ({anonymised_events})
FROM (
    WITH view_events AS (FROM anonymised)
    SELECT f.*, v.ip_address, v.country
    FROM ({daily_plays}) f LEFT JOIN ({dim_visitor}) v ON f.visitor_id = v.visitor_id
)
