-- Every passage of every stop document: trips in the order of their clock text, repeats multiplied.
SELECT c.*, t.direction_id AS direction, s.stop_name, s.stop_lon, s.stop_lat
FROM (
    SELECT *, lag(stop_id) OVER trip AS previous_stop, lead(stop_id) OVER trip AS next_stop
    FROM clocked_stop_times
    WINDOW trip AS (
        PARTITION BY feed_id, trip_id
        ORDER BY arrival_time NULLS FIRST, stop_sequence NULLS FIRST, stop_id NULLS FIRST)
) c
JOIN trips t USING (feed_id, trip_id)
JOIN stops s USING (feed_id, stop_id)
