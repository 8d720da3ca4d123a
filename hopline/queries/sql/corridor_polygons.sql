SELECT request_id, vertex_no,
    (origin_lon + dest_lon) / 2 + d * cos(t) * cos(r) - d / 2 * sin(t) * sin(r) AS lon,
    (origin_lat + dest_lat) / 2 + d * cos(t) * sin(r) + d / 2 * sin(t) * cos(r) AS lat
FROM (
    SELECT *, 2 * pi() * vertex_no / 19 AS t,
        sqrt(pow(dest_lon - origin_lon, 2) + pow(dest_lat - origin_lat, 2)) AS d,
        atan2(dest_lat - origin_lat, dest_lon - origin_lon) AS r
    FROM (SELECT *, unnest(range(19))::INT AS vertex_no FROM valid_requests)
)
WHERE d > 0
