SELECT request_id, n_stops, n_stops >= 200 AS too_many, radius_m,
    ((200000 * n_stops + radius_m) // nullif(2 * radius_m, 0)) / 100 AS stops_density
FROM (
    SELECT request_id, (SELECT count(*) FROM corridor_stops c WHERE c.request_id = r.request_id) AS n_stops,
        floor(1.5 * (2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(dest_lat - origin_lat) / 2), 2)
            + cos(radians(origin_lat)) * cos(radians(dest_lat))
            * pow(sin(radians(dest_lon - origin_lon) / 2), 2))))))::BIGINT AS radius_m
    FROM valid_requests r
)
