SELECT request_id, count(*) AS n_copies,
    CASE WHEN (abs(origin_lon) <= 180 AND abs(origin_lat) <= 90
            AND abs(dest_lon) <= 180 AND abs(dest_lat) <= 90
            AND NOT isnan(origin_lon + origin_lat + dest_lon + dest_lat)) IS NOT TRUE THEN 'bad_point'
        WHEN start_s IS NULL THEN 'bad_time'
        WHEN has_streets IS NOT TRUE THEN 'no_streets'
        ELSE 'ok' END AS verdict,
    start_s
FROM (
    SELECT *, place_id IN (SELECT place_id FROM street_nodes) AS has_streets,
        CASE WHEN regexp_full_match(start_time, ' *[0-9]{1,2}:[0-5][0-9]:[0-5][0-9] *') THEN
            split_part(start_time, ':', 1)::BIGINT * 3600
            + split_part(start_time, ':', 2)::BIGINT * 60
            + split_part(start_time, ':', 3)::BIGINT
        END AS start_s
    FROM travel_requests
)
GROUP BY ALL
