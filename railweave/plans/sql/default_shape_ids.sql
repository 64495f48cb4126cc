SELECT * REPLACE (CASE WHEN feed IN (SELECT feed FROM shapes) THEN shape_id END AS shape_id) FROM clean_trips
