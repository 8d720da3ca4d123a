SELECT c.feed_id, c.trip_id, c.stop_sequence,
    CASE WHEN b.time_s >= a.time_s
        THEN a.time_s + (b.time_s - a.time_s) * (c.n - a.n) // (b.n - a.n) END AS estimated_s
FROM numbered_calls c
ASOF LEFT JOIN (SELECT * FROM numbered_calls WHERE time_s IS NOT NULL) a
    ON a.feed_id = c.feed_id AND a.trip_id = c.trip_id AND c.n > a.n
ASOF LEFT JOIN (SELECT * FROM numbered_calls WHERE time_s IS NOT NULL) b
    ON b.feed_id = c.feed_id AND b.trip_id = c.trip_id AND c.n < b.n
WHERE c.time_s IS NULL
