SELECT n.request_id, n.feed_id, n.stop_id, c.arrival_s AS next_s, c.trip_id, c.arrival_s - r.start_s AS wait_s
FROM nearest_stops n
JOIN valid_requests r USING (request_id)
LEFT JOIN timed_calls c ON c.feed_id = n.feed_id AND c.stop_id = n.stop_id AND c.arrival_s >= r.start_s
QUALIFY row_number() OVER (PARTITION BY n.request_id, n.stop_rank ORDER BY c.arrival_s, c.trip_id) = 1
