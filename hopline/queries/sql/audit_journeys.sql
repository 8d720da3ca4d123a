SELECT path,
    CASE WHEN depart_lon + depart_lat + dest_lon + dest_lat IS NULL OR coalesce(len(steps), 0) = 0
            OR ratio_car_transport + stops_density + time_car + time_transport IS NULL THEN 'incomplete'
        WHEN has_bad_step THEN 'bad_step'
        WHEN NOT has_ride THEN 'no_ride'
        WHEN has_double_walk THEN 'double_walk'
        WHEN shortest_step_s < 0 THEN 'time_falls'
        WHEN time_transport IS DISTINCT FROM from_steps_s OR time_car <= 300
            OR abs(ratio_car_transport - time_transport / (time_car - 300)) > 0.01 THEN 'bad_metrics'
        ELSE 'ok' END AS verdict,
    time_transport - from_steps_s AS drift_s
FROM stored_journeys
LEFT JOIN (
    SELECT path,
        bool_or(time_s IS NULL OR (mode IN ('walk', 'transport')) IS NOT TRUE) AS has_bad_step,
        bool_or(mode = 'transport') AS has_ride,
        bool_or(mode = 'walk' AND mode_before = 'walk') AS has_double_walk,
        min(took_s) AS shortest_step_s,
        last(time_s ORDER BY step_no) - min(time_s) FILTER (step_no = 2) AS from_steps_s
    FROM journey_steps
    GROUP BY path
) USING (path)
