SELECT request_id, place_id,
    first(node_id ORDER BY src_m, node_id) AS src, first(node_id ORDER BY dst_m, node_id) AS dst,
    min(src_m) AS src_snap_m, min(dst_m) AS dst_snap_m
FROM (
    SELECT request_id, place_id, node_id,
        2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(lat - origin_lat) / 2), 2)
            + cos(radians(origin_lat)) * cos(radians(lat))
            * pow(sin(radians(lon - origin_lon) / 2), 2)))) AS src_m,
        2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(lat - dest_lat) / 2), 2)
            + cos(radians(dest_lat)) * cos(radians(lat))
            * pow(sin(radians(lon - dest_lon) / 2), 2)))) AS dst_m
    FROM valid_requests JOIN street_nodes USING (place_id)
)
GROUP BY request_id, place_id
