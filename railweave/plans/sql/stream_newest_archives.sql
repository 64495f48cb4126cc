SELECT location, delivery_id, published_at, sha256(content) AS sha256, count(*) OVER place AS n_deliveries,
       max(received_at) OVER place AS last_received_at
FROM feed_archives
WINDOW place AS (PARTITION BY location)
QUALIFY row_number() OVER (place ORDER BY published_at DESC NULLS LAST, delivery_id DESC) = 1
