SELECT feed, service_id FROM service_days WHERE service_date = DATE '2025-03-12'
