-- Each trip's sequence numbers, counted from 1, with their earliest valid time.
SELECT feed_id, trip_id, stop_sequence, min(arrival_s) AS time_s,
    row_number() OVER (PARTITION BY feed_id, trip_id ORDER BY stop_sequence) AS n
FROM clocked_stop_times
WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL
GROUP BY feed_id, trip_id, stop_sequence
