WITH named AS (
    SELECT station_id, x, y, regexp_extract_all(lower(stop_name), '(?s).') AS letters
    FROM station_footprints JOIN station_names USING (station_id)
    WHERE stop_name IS NOT NULL
), close AS (
    SELECT a.station_id, b.station_id AS other_id, a.letters, b.letters AS other_letters,
           list_distinct(a.letters || b.letters) AS alphabet, sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS d
    FROM named a JOIN named b ON a.station_id < b.station_id
    WHERE d <= 1000
)
-- DuckDB's edit distance counts bytes, so each pair of names is first respelled with one byte per letter.
SELECT station_id, other_id,
       levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN letters], ''),
                   array_to_string([chr(list_position(alphabet, c)) FOR c IN other_letters], ''))::INTEGER AS name_edits,
       if(d < 0.001, 0, d) AS distance_m
FROM close
WHERE name_edits <= 2
