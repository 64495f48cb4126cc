SELECT * FROM feed_manifest WHERE COLUMNS(*) IS NOT NULL
