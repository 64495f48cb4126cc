WITH expected AS (
    SELECT feed, file_name, unnest(string_split(l.header, ',')) AS column_name, true AS is_expected
    FROM feed_files JOIN table_layouts l USING (file_name)
), found AS (
    SELECT feed, file_name, column_name, bool_or(written = column_name) AS is_exact
    FROM header_names SEMI JOIN table_layouts USING (file_name)
    GROUP BY ALL
)
SELECT feed, file_name, column_name,
       CASE WHEN is_exact IS NULL THEN 'missing' WHEN is_expected IS NULL THEN 'extra'
            WHEN NOT is_exact THEN 'padded' END AS finding
FROM expected FULL JOIN found USING (feed, file_name, column_name)
WHERE finding IS NOT NULL
