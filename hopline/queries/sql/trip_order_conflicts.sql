SELECT feed_id, trip_id, count(*) AS n_calls,
    count(*) FILTER (next_s < arrival_s) AS backward_steps,
    count(*) FILTER (next_s >= arrival_s AND next_time < arrival_time) AS text_only_steps
FROM (
    SELECT *, lead(arrival_s) OVER trip AS next_s, lead(arrival_time) OVER trip AS next_time
    FROM (SELECT DISTINCT feed_id, trip_id, stop_sequence, arrival_time, arrival_s FROM clocked_stop_times)
    WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL AND arrival_s IS NOT NULL
    WINDOW trip AS (PARTITION BY feed_id, trip_id ORDER BY stop_sequence, arrival_s, arrival_time)
)
GROUP BY feed_id, trip_id
HAVING backward_steps > 0 OR text_only_steps > 0
