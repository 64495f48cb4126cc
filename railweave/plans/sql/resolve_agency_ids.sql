SELECT * REPLACE (if(feed IN (SELECT feed FROM linked_feeds), agency_id, feed) AS agency_id) FROM clean_agency
