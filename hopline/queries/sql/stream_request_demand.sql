SELECT place_id, to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS window_start,
    count(DISTINCT request_id) AS n_requests
FROM travel_requests
WHERE place_id IS NOT NULL
GROUP BY ALL
