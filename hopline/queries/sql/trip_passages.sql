SELECT feed_id, trip_id, call_no, stop_sequence, stop_id, arrival_s, direction, previous_stop, next_stop
FROM (
    SELECT *, (row_number() OVER trip)::INT AS call_no,
        lag(stop_id) OVER trip AS previous_stop, lead(stop_id) OVER trip AS next_stop
    FROM (SELECT DISTINCT feed_id, trip_id, stop_sequence, stop_id, arrival_s FROM clocked_stop_times)
    WINDOW trip AS (
        PARTITION BY feed_id, trip_id
        ORDER BY stop_sequence NULLS LAST, arrival_s NULLS LAST, stop_id NULLS LAST)
)
JOIN (SELECT feed_id, trip_id, min(direction_id) AS direction FROM trips GROUP BY ALL) USING (feed_id, trip_id)
SEMI JOIN stops USING (feed_id, stop_id)
