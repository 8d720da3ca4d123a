SELECT feed_id,
    count(*) FILTER (finding = 'call') AS n_calls,
    count(*) FILTER (finding = 'bad clock') AS bad_clocks,
    count(*) FILTER (finding = 'unknown trip') AS unknown_trips,
    count(*) FILTER (finding = 'unknown stop') AS unknown_stops,
    count(*) FILTER (finding = 'repeated key') AS repeated_keys,
    count(DISTINCT id) FILTER (finding = 'unlocated') AS unlocated_stops,
    count(DISTINCT id) FILTER (finding = 'unserved') AS unserved_stops,
    count(DISTINCT id) FILTER (finding = 'empty') AS empty_trips
FROM (
    SELECT feed_id, 'call' AS finding, NULL::VARCHAR AS id FROM stop_times
    UNION ALL SELECT feed_id, 'bad clock', NULL FROM clocked_stop_times WHERE arrival_s IS NULL
    UNION ALL SELECT feed_id, 'unknown trip', NULL FROM stop_times ANTI JOIN trips USING (feed_id, trip_id)
    UNION ALL SELECT feed_id, 'unknown stop', NULL FROM stop_times ANTI JOIN stops USING (feed_id, stop_id)
    UNION ALL SELECT feed_id, 'unlocated', stop_id FROM stops ANTI JOIN stop_locations USING (feed_id, stop_id)
    UNION ALL SELECT feed_id, 'unserved', stop_id FROM stops ANTI JOIN stop_times USING (feed_id, stop_id)
    UNION ALL SELECT feed_id, 'empty', trip_id FROM trips ANTI JOIN stop_times USING (feed_id, trip_id)
    UNION ALL SELECT feed_id, 'repeated key', NULL FROM stop_times
        WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY feed_id, trip_id, stop_sequence) > 1
)
GROUP BY feed_id
