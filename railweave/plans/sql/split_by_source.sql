SELECT entry_id, feed, 'download' AS transfer, address AS location FROM drop_incomplete WHERE source_type = 'U'
UNION ALL
SELECT entry_id, feed, 'copy', address || '.zip' FROM drop_incomplete WHERE source_type = 'F'
