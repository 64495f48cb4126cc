WITH calls AS (
    SELECT feed, trip_id, stop_sequence, coalesce(min(a.seconds), min(d.seconds)) AS arrival,
           coalesce(min(d.seconds), min(a.seconds)) AS departure,
           row_number() OVER (PARTITION BY feed, trip_id ORDER BY stop_sequence) AS place
    FROM clean_stop_times
    LEFT JOIN valid_times a ON a.text = arrival_time
    LEFT JOIN valid_times d ON d.text = departure_time
    WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL
    GROUP BY feed, trip_id, stop_sequence
), timed AS (
    SELECT * FROM calls WHERE arrival IS NOT NULL
)
SELECT c.feed, c.trip_id, c.stop_sequence,
       CASE WHEN n.arrival >= p.departure
            THEN p.departure + (n.arrival - p.departure) * (c.place - p.place) // (n.place - p.place)
       END::INTEGER AS time_s,
       printf('%02d:%02d:%02d', time_s // 3600, time_s // 60 % 60, time_s % 60) AS time_text
FROM calls c
ASOF JOIN timed p ON p.feed = c.feed AND p.trip_id = c.trip_id AND c.place > p.place
ASOF JOIN timed n ON n.feed = c.feed AND n.trip_id = c.trip_id AND c.place < n.place
WHERE c.arrival IS NULL
