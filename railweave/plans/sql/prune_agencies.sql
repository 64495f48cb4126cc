SELECT * REPLACE ('https://publisher.example/' AS agency_url)
FROM resolve_agency_ids a
WHERE EXISTS (
    SELECT 1 FROM rail_routes r
    WHERE r.feed = a.feed
      AND (r.agency_id IS NOT DISTINCT FROM a.agency_id OR r.feed NOT IN (SELECT feed FROM linked_feeds))
)
