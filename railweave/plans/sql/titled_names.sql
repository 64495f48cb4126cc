-- Every stop name with its title case: a letter is small if it follows a cased letter, else capital.
SELECT stop_name,
       array_to_string([if(i > 1 AND regexp_matches(letters[i - 1], '[\p{Lu}\p{Ll}\p{Lt}]'), lower(c), upper(c))
                        FOR c, i IN letters], '') AS titled
FROM (SELECT DISTINCT stop_name, regexp_extract_all(stop_name, '(?s).') AS letters FROM clean_stops)
