SELECT feed_id, trip_id, (row_number() OVER trip)::INT AS call_no,
    stop_id AS from_stop, lead(stop_id) OVER trip AS to_stop,
    arrival_s AS depart_s, lead(arrival_s) OVER trip AS arrive_s
FROM timed_calls
WINDOW trip AS (PARTITION BY feed_id, trip_id ORDER BY stop_sequence, arrival_s, stop_id)
QUALIFY to_stop <> from_stop AND arrive_s >= depart_s
