-- A stop is inside when it lies to the left of all 19 sides.
SELECT box.request_id, s.feed_id, s.stop_id, s.lon, s.lat
FROM (
    SELECT request_id, min(lon) AS west, max(lon) AS east, min(lat) AS south, max(lat) AS north
    FROM corridor_polygons
    GROUP BY request_id
) box
JOIN stored_stops s ON s.lon BETWEEN west AND east AND s.lat BETWEEN south AND north
JOIN corridor_polygons a ON a.request_id = box.request_id
JOIN corridor_polygons b ON b.request_id = a.request_id AND b.vertex_no = (a.vertex_no + 1) % 19
GROUP BY ALL
HAVING min((b.lon - a.lon) * (s.lat - a.lat) - (b.lat - a.lat) * (s.lon - a.lon)) >= 0
