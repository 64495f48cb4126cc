WITH r AS (
    SELECT row_number() OVER () AS line, feed, route_id,
           if(feed IN (SELECT feed FROM linked_feeds), agency_id, feed) AS agency_id
    FROM clean_routes
), a AS (
    SELECT feed, agency_name, if(feed IN (SELECT feed FROM linked_feeds), agency_id, feed) AS agency_id
    FROM clean_agency
)
SELECT r.feed, route_id, r.agency_id, count(DISTINCT agency_name) AS n_names, min(agency_name) AS agency_name
FROM r LEFT JOIN a ON r.feed = a.feed AND r.agency_id IS NOT DISTINCT FROM a.agency_id
GROUP BY line, r.feed, route_id, r.agency_id
