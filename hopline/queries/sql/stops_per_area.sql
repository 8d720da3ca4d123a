-- A polygon's area is the sum of the triangles between its sides and any point, here the origin.
SELECT request_id, n_stops, n_stops / km2 AS stops_per_km2
FROM corridor_stop_counts
LEFT JOIN (
    SELECT r.request_id,
        sum((a.lon - origin_lon) * (b.lat - origin_lat) - (b.lon - origin_lon) * (a.lat - origin_lat)) / 2
            * pow(radians(6371), 2) * cos(radians(avg(a.lat))) AS km2
    FROM valid_requests r
    JOIN corridor_polygons a ON a.request_id = r.request_id
    JOIN corridor_polygons b ON b.request_id = r.request_id AND b.vertex_no = (a.vertex_no + 1) % 19
    GROUP BY r.request_id
) USING (request_id)
