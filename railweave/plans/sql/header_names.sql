-- The column names in each file's header, as written and trimmed.
SELECT feed, file_name, written, trim(written, blanks) AS column_name
FROM (SELECT feed, file_name, unnest(header) AS written FROM feed_files) JOIN white_space ON true
WHERE column_name <> ''
