-- The distinct calls of known trips that lack nothing.
SELECT DISTINCT feed_id, trip_id, stop_sequence, stop_id, arrival_s
FROM clocked_stop_times SEMI JOIN trips USING (feed_id, trip_id)
WHERE stop_sequence IS NOT NULL AND stop_id IS NOT NULL AND arrival_s IS NOT NULL
