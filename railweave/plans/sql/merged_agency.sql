SELECT * REPLACE (feed AS agency_id) FROM prune_agencies
