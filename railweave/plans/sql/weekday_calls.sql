SELECT * FROM timed_calls SEMI JOIN weekday_services USING (feed, service_id)
